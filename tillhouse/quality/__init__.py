"""Data quality checks and diagnostic reports for their failures."""
