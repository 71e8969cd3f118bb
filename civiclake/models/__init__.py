"""Spark ML models: peer groups, index estimates and risk scores."""
