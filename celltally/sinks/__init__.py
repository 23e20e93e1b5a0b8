"""Atomic writers for named files and persisted tables. An interrupted write never exposes partial output."""
