"""Statistical models fitted to pages, rates and run history."""
