"""Queries on per-tick technical indicators."""
