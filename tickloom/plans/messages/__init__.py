"""Queries on the tick topic."""
