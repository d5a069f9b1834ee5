"""Data quality checks for source pages."""
