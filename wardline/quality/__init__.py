"""Data quality checks for the warehouse before extraction and for extracts before release."""
