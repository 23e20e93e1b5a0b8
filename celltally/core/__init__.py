"""Domain-independent utilities for storage, checkpointing, joins and ordering."""
