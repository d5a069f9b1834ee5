"""Rate extraction from HTML pages."""
