"""Daily data quality counters stored as JSON files in two layouts.

- ``current``: ``stats_<date>.json`` contains a single document.
- ``old``: ``date=<date>/part-*.json`` are legacy JSON Lines files; only the first line of the first file is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.documents import as_integer, get_variant, with_parsed_json
from tickloom.functions.numbers import zero_if_null
from tickloom.operators.quality import TOTAL_COLUMNS

CURRENT_PATH_PATTERN = r"^stats_\d{4}-\d\d-\d\d\.json\z"
LEGACY_PATH_PATTERN = r"^date=\d{4}-\d\d-\d\d/part-[^/]*\.json\z"


def parse_counter_files(files: DataFrame) -> DataFrame:
    """Parse counter files into one row per date with its ``layout`` and totals. Unparseable totals default to 0.

    A file in the current layout takes precedence over legacy files, even if it is malformed.
    """
    path = F.col("file_path")
    is_legacy = path.rlike(LEGACY_PATH_PATTERN)
    candidate = F.struct(
        F.when(is_legacy, "old").otherwise("current").alias("layout"),
        F.when(is_legacy, F.regexp_substr("body", F.lit(r"\S[^\n]*")))
        .otherwise(F.col("body"))
        .alias("text"),
    )
    totals = [
        zero_if_null(as_integer(get_variant("document", name))).alias(name)
        for name in TOTAL_COLUMNS
    ]
    selected_files = (
        files.filter(path.rlike(CURRENT_PATH_PATTERN) | is_legacy)
        .groupBy(
            F.regexp_substr(path, F.lit(r"\d{4}-\d\d-\d\d"))
            .try_cast("date")
            .alias("stats_date")
        )
        .agg(F.min_by(candidate, F.struct(is_legacy, path)).alias("chosen"))
        .filter(F.col("stats_date").isNotNull())
    )
    return with_parsed_json(selected_files, "chosen.text").select(
        "stats_date", "chosen.layout", *totals
    )
