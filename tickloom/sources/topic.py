"""The tick topic, backed by either Kafka or a folder.

Both backends accept messages with ``seq``, ``received_at``, ``sensor_id`` and ``body``, and return ``seq``,
``received_at`` and ``body``. ``seq`` orders messages within a series; it need not be unique across series.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.operators.spans import ARRIVAL_ORDER, split_series
from tickloom.session import configure_session
from tickloom.sources.inputs import create_empty_df, create_file_stream_reader
from tickloom.sources.journal import Journal


class FolderTopic:
    """A topic stored as Parquet files. Each run's messages are published atomically and exactly once.

    ``symbol`` records a message's feed symbol. Together with ``seq`` it identifies the source payload.
    """

    SCHEMA = f"{schemas.TICK_MESSAGES}, symbol string"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._runs = Journal(spark, folder)

    def publish(
        self, messages: DataFrame, run_id: str, *, in_bulk: bool = False
    ) -> None:
        """Publish a run's messages idempotently. ``seq`` preserves their order, even with ``in_bulk``."""
        columns = [
            name
            for name in schemas.column_names(self.SCHEMA)
            if name in messages.columns
        ]
        self._runs.publish(run_id, messages.select(*columns).write.parquet)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        if self._runs.latest() is None:
            return create_empty_df(self._spark, self.SCHEMA)
        return self._spark.read.schema(self.SCHEMA).parquet(self._runs.every_entry)

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream from the earliest message. Without ``max_files``, micro-batches contain complete runs, in order."""
        return (
            create_file_stream_reader(self._spark, max_files)
            .schema(schemas.TICK_MESSAGES)
            .parquet(self._runs.every_entry)
        )


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Messages are keyed by series, so offsets order each series. Spark's Kafka sink is at-least-once and may
    resend a failed micro-batch; ``streaming.resends`` deduplicates those messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        **source_options: str,
    ) -> None:
        self._spark = configure_session(spark)
        self._name = name
        self._source_options = source_options
        self._connection = {"kafka.bootstrap.servers": bootstrap_servers}

    def publish(
        self, messages: DataFrame, run_id: str, *, in_bulk: bool = False
    ) -> None:
        """Publish a run's messages. Not idempotent: the broker cannot detect a repeated run."""
        to_kafka_records(messages, in_bulk).write.format("kafka").options(
            topic=self._name, **self._connection
        ).save()

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream from the earliest offset, unless overridden by the source options."""
        if max_files:
            raise ValueError(
                "limit the intake from a broker with the source option maxOffsetsPerTrigger"
            )
        options = {
            "subscribe": self._name,
            "startingOffsets": "earliest",
            **self._connection,
            **self._source_options,
        }
        return from_kafka_records(
            self._spark.readStream.format("kafka").options(**options).load()
        )


def to_kafka_records(messages: DataFrame, in_bulk: bool = False) -> DataFrame:
    """Convert messages to Kafka records. One task sends each series, preserving its order in the topic partition.

    With ``in_bulk``, a series too large for one task is split into spans, whose records may interleave.
    """
    if in_bulk:
        partitioned_df = split_series(messages, ARRIVAL_ORDER).rows.repartition(
            "sensor_id", "span"
        )
    else:
        partitioned_df = messages.repartition("sensor_id")
    sorted_df = partitioned_df.sortWithinPartitions("seq")
    return sorted_df.select(
        F.col("sensor_id").alias("key"), F.col("body").alias("value")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Invalid UTF-8 produces a null body."""
    body = F.try_validate_utf8(F.col("value").cast("string"))
    return records.select(
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("received_at"),
        body.alias("body"),
    )


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open the topic at ``kafka://<servers>/<name>[?<source option>=<value>&...]``, or in the folder ``location``."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(spark, location)
    options = dict(option.split("=", 1) for option in url.query.split("&") if option)
    return KafkaTopic(spark, url.netloc, url.path.strip("/"), **options)
