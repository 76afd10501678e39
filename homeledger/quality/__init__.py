"""Data quality checks for missing, implausible and incomplete source data."""
