"""Read-only data quality checks that locate problems in delivered and stored rows."""
