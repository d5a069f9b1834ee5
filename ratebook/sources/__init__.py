"""Data sources and sinks: files, web hosts and SQL databases."""
