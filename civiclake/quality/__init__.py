"""Declarative data quality rules and the jobs that report on them."""
