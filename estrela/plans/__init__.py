"""The road-accident warehouse: feeds, dimensions, fact, checks and reports."""
