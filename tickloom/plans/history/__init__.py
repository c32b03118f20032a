"""Queries on the landing area and the archive."""
