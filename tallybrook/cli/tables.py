"""Resolve CLI table arguments: a path if the value contains a slash, otherwise a catalog name."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tallybrook.sources.kafka import open_topic
from tallybrook.sources.tables import Table
from tallybrook.sources.versioned import VersionedTable


def resolve_table_name(spark: SparkSession, table: str) -> str:
    """Return a queryable table name, registering a temporary view if ``table`` is a path."""
    if "/" not in table:
        return table
    view_name = f"{_table_name_for_path(table)}_source"
    store = VersionedTable(spark, table)
    df = store.read() if store.exists() else spark.read.parquet(table)
    df.createOrReplaceTempView(view_name)
    return view_name


def source(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(resolve_table_name(spark, table))


def deliveries(spark: SparkSession, table: str) -> DataFrame:
    """Read all messages from a catalog table or a topic."""
    return open_topic(spark, table).read() if "/" in table else spark.table(table)


def destination(spark: SparkSession, table: str) -> Table:
    return (
        Table(spark, _table_name_for_path(table), table)
        if "/" in table
        else Table(spark, table)
    )


def resolve_quarantine_table(
    spark: SparkSession, table: str, suffix: str, override: str | None
) -> Table:
    """Return the table for rejected rows: ``override`` if set, otherwise ``<table>_<suffix>``."""
    return destination(spark, override or f"{table.rstrip('/')}_{suffix}")


def _table_name_for_path(path: str) -> str:
    return f"folder_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
