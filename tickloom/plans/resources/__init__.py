"""Queries on container statistics."""
