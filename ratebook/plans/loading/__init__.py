"""Incremental loading and maintenance of the rate tables."""
