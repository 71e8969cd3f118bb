"""Marts, indicators and analyses over the source tables."""
