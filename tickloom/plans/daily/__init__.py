"""Queries that build and maintain the daily table."""
