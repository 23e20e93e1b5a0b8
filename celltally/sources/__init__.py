"""Readers that parse the lines of each file format into a typed DataFrame."""
