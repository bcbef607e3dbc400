"""Read-only data quality checks and audits."""
