"""Queries that train, load and inspect the baseline model."""
