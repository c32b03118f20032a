"""Built-in queries. Each takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` holds the Parquet inputs.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the written
data; input tables are never modified. Streaming queries run until all available input is processed. The
``.sql`` files next to the queries are DuckDB reference implementations, which the tests compare against.
"""

from datetime import UTC, datetime

# Default reference time that queries treat as "now".
AS_OF = datetime(2024, 3, 6, 18, tzinfo=UTC)
