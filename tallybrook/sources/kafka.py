"""Kafka-backed topics. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.sources.topics import Topic

SCHEME = "kafka://"


def open_topic(
    spark: SparkSession, address: str, batch_limit: int | None = None
) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name`` or at a directory path.

    ``batch_limit`` caps the micro-batch size, in records for Kafka and in files for a directory.
    """
    if address.startswith(SCHEME):
        return KafkaTopic(spark, address, records_per_batch=batch_limit)
    return Topic(spark, address, files_per_batch=batch_limit)


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka-backed drop-in replacement for a file-based topic.

    Reads are exactly-once. Appends are only at-least-once because Spark writes to Kafka
    without transactions: a retry can republish a batch regardless of its ``load_id``. Ordering
    is not guaranteed across partitions, so configure ``lateness`` for windowed jobs.
    """

    records_per_batch: int | None = None

    @property
    def is_limited(self) -> bool:
        return bool(self.records_per_batch)

    def create(self) -> KafkaTopic:
        """No-op: Kafka topics are created on the broker."""
        return self

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self._reader_options())
        )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream
        if self.records_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.records_per_batch)
        return from_kafka_records(reader.load(format="kafka", **self._reader_options()))

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        to_kafka_records(rows).write.save(
            format="kafka", topic=self._name(), **self._servers()
        )

    def _name(self) -> str:
        return urlsplit(self.path).path.strip("/")

    def _servers(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": urlsplit(self.path).netloc}

    def _reader_options(self) -> dict[str, str]:
        base_options = {"startingOffsets": "earliest", "includeHeaders": "true"}
        return self._servers() | base_options | {"subscribe": self._name()}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages; a missing ID header defaults to ``partition-offset``."""

    def get_header(name: str) -> Column:
        matching_headers = F.filter("headers", lambda header: header["key"] == name)
        return F.try_element_at(matching_headers, F.lit(-1))["value"].cast("string")

    fallback_id = F.concat_ws("-", "partition", "offset")
    published_at = F.timestamp_micros(get_header("published_at").try_cast("long"))
    return records.select(
        F.coalesce(get_header("message_id"), fallback_id).alias("message_id"),
        get_header("publisher_id").try_cast("long").alias("publisher_id"),
        F.coalesce("value", F.lit(b"")).alias("payload"),
        F.coalesce(published_at, "timestamp").alias("published_at"),
        F.col("timestamp").alias("received_at"),
        get_header("origin_id").alias("origin_id"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with the payload as the value and metadata in headers."""
    attributes = {
        name: F.col(name) for name in ("message_id", "publisher_id", "origin_id")
    }
    attributes["published_at"] = F.unix_micros("published_at")
    headers = [
        F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in attributes.items()
    ]
    return messages.select(
        F.col("payload").alias("value"), F.array(*headers).alias("headers")
    )
