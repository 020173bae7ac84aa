"""Data quality checks for the source feed and the stored tables."""
