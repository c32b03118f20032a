"""File-level access to the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.files import HadoopFileSystem
from tickloom.sources.inputs import is_parquet, read_optional, stream_input


class LandingArea:
    """A folder of JSON Lines, or a ``.parquet`` table whose ``file_name`` identifies each row's source file.

    Files must be written atomically and be immutable. A location that does not exist yet is treated as empty.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark, self._location = spark, location

    def files(self) -> DataFrame:
        """Return ``file_name`` and ``appeared_at`` for every file. JSON files are listed without being opened."""
        if is_parquet(self._location) or not HadoopFileSystem(
            self._spark, self._location
        ).exists(self._location):
            return (
                self.read()
                .groupBy("file_name")
                .agg(F.max("landed_at").alias("appeared_at"))
            )
        listing = self._spark.read.load(
            self._location, "binaryFile", recursiveFileLookup=True
        )
        return listing.select("_metadata.file_path", "modificationTime").toDF(
            "file_name", "appeared_at"
        )

    def read(self, files: DataFrame | None = None) -> DataFrame:
        """Read all files, or only those listed in ``files``, pruning the rest from the scan."""
        df = read_optional(self._spark, "landed_ticks", self._location)
        file_name = F.col("file_name")
        if files is None:
            return df
        if not is_parquet(self._location):
            return df.filter(
                file_name.isin(
                    [row.file_name for row in files.select(file_name).collect()]
                )
            )
        min_name, max_name = files.agg(F.min(file_name), F.max(file_name)).first()
        return (
            df.filter(file_name.between(min_name, max_name))
            .join(files, "file_name", "left_semi")
            .select(*df.columns)
        )

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream each file's rows once, oldest file first."""
        if max_files and is_parquet(self._location):
            raise ValueError(
                "a limit on files could split the rows of one landing file in a Parquet table"
            )
        return stream_input(self._spark, "landed_ticks", self._location, max_files)
