"""Downstream analyses of the final counts, treating each sample as a single cell."""
