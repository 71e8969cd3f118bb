"""Readers for the source tables and for incoming CSV, JSON and GeoJSON files."""
