"""Batch jobs that take DataFrames, write their results, and are safe to retry after any failure."""
