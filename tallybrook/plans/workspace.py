"""Output locations for a single run of a built-in query."""

import uuid

from pyspark.sql import SparkSession

from tallybrook.session import new_scratch_path
from tallybrook.sources.tables import Table
from tallybrook.sources.topics import MESSAGE_SCHEMA, Topic
from tallybrook.sources.versioned import VersionedTable


class Workspace:
    """A new folder under ``spark.checkpoint.dir``, with table names that no other run uses."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)
        self._table_prefix = f"{label}_{uuid.uuid4().hex[:12]}"
        self.checkpoint = self.path("checkpoint")

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def table(self, name: str) -> Table:
        return Table(self._spark, f"{self._table_prefix}_{name}", self.path(name))

    def versioned_table(self, name: str) -> VersionedTable:
        return VersionedTable(self._spark, self.path(name))

    def topic(self, name: str, schema: str = MESSAGE_SCHEMA) -> Topic:
        return Topic(self._spark, self.path(name), schema).create()
