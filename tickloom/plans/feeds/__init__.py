"""Queries on the raw market feeds."""
