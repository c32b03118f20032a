"""Queries on the live pipeline: the EMA band, message routing and the serving table."""
