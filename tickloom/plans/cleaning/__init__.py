"""Queries for the batch pipeline's outlier filters."""
