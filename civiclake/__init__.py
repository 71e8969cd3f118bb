"""A PySpark warehouse for municipal open data: ingestion, data quality checks, data marts and analytics."""
