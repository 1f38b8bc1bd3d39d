"""Topics: append-only folders of messages that can be read as a table or as a stream."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.sources.storage import (
    ANY_FILE_AGE,
    StoragePath,
    commit_time,
    write_load_atomically,
)

# ``origin_id`` identifies the source row or message that a published message was derived from.
MESSAGE_SCHEMA = (
    "message_id STRING, publisher_id BIGINT, payload BINARY, "
    "published_at TIMESTAMP, received_at TIMESTAMP, origin_id STRING"
)


@dataclass(frozen=True)
class Topic:
    """An append-only Parquet dataset with a declared schema.

    Any number of jobs may append and read; each reader tracks progress in its own checkpoint.
    Set ``schema`` to use it for other feeds, such as receipts or corrections.
    ``files_per_batch`` limits the number of files in each micro-batch.

    A null ``received_at`` defaults to the load's commit time, so a slow publisher does not produce
    late data. Disable ``stamps_receipt`` if every message sets ``received_at``, so that filters on
    that column can skip files.
    """

    spark: SparkSession
    path: str
    schema: str = MESSAGE_SCHEMA
    files_per_batch: int | None = None
    stamps_receipt: bool = True

    def __post_init__(self):
        if not self.path:
            raise ValueError("a topic is required")

    @property
    def is_limited(self) -> bool:
        """Whether micro-batches are rate-limited and may leave part of the backlog unread."""
        return bool(self.files_per_batch)

    def create(self) -> Topic:
        """Create the folder if it is missing, so that readers can start before any writer."""
        StoragePath(self.spark, self.path).make_folder()
        return self

    def read(self) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        reader = self.spark.read.schema(self.schema)
        return self._received(reader.parquet(self.path, recursiveFileLookup=True))

    def stream(self) -> DataFrame:
        """Read the topic's existing and future messages as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self.schema).options(**ANY_FILE_AGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return self._received(reader.parquet(self.path, recursiveFileLookup=True))

    def append(self, df: DataFrame, load_id: str | None = None) -> int | None:
        """Atomically append ``df`` and return the row count.

        Idempotent per ``load_id``: a retry writes nothing and returns ``None``.
        """
        name = f"load={load_id or uuid.uuid4().hex}"
        return write_load_atomically(
            df, StoragePath(self.spark, self.path), name, timed=True
        )

    def _received(self, df: DataFrame) -> DataFrame:
        if not self.stamps_receipt or "received_at" not in df.columns:
            return df
        return df.withColumn("received_at", F.coalesce("received_at", commit_time()))
