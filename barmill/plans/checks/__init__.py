"""Data quality checks and profiling for the feed and the bar store."""
