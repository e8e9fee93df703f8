"""Data quality checks for the raw tables and for data that curation drops, imputes or overrides."""
