"""Structured Streaming jobs. Each ``start_*`` function returns the running query.

Jobs that depend on ordering within a series run the batch operators on every micro-batch and persist their
state as Parquet snapshots. Unlike a per-key state function, this lets a skewed series be split across many
tasks, and it guarantees that streaming and batch results match.

``every`` sets the trigger interval; without it, a job processes the available data and stops.
"""
