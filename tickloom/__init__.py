"""Batch and streaming analytics for keyed price and sensor series, built on PySpark.

A *tick* is a single timestamped price for a *series* (``sensor_id``). The package has the following layers:

- ``functions``: column expressions.
- ``operators``: DataFrame transformations.
- ``sources``: readers and crash-safe writers.
- ``jobs`` and ``streaming``: batch jobs and streaming queries that read, transform and write data.
- ``plans``: predefined queries over a directory of Parquet tables.
"""

__version__ = "0.1.0"
