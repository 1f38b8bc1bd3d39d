"""File-based catalog tables that support concurrent batch and streaming appends.

Spark's streaming file sink keeps a metadata log that hides files from other writers, so it cannot
share a table, and Spark's batch appends are not idempotent. Here every load is first written to a
hidden staging folder. Tables created by this module commit it with a single folder rename.

Spark does not read subfolders of a partition, or of an unpartitioned table created elsewhere. For
those tables, new partitions are moved in as folders and other rows as a few large files, in
parallel. Retrying a load after a crash only completes the remaining moves.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallybrook.sources.schemas import required
from tallybrook.sources.storage import StoragePath, parallel_map, write_load_atomically

# The partition value that Spark uses for nulls.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LOAD_FOLDER = "load="
_RECURSIVE_LOOKUP_OPTION = "recursiveFileLookup"


@dataclass(frozen=True)
class TableLayout:
    """A table's location, file format, storage options and partition columns."""

    folder: StoragePath
    file_format: str
    options: dict[str, str]
    partition_by: list[str]

    @property
    def write_options(self) -> dict:
        """The ``DataFrameWriter.save`` arguments that match this layout."""
        return {
            **self.options,
            "format": self.file_format,
            "partitionBy": self.partition_by,
        }


@dataclass(frozen=True)
class Table:
    """A table in the session catalog. ``location`` is used only when creating the table.

    Partitions are identified by their Hive-style relative path, such as ``day=2024-01-31``.
    """

    spark: SparkSession
    name: str
    location: str | None = None

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def appender(self, schema: StructType) -> TableAppender:
        """Create the table if missing, validate it against ``schema`` and return an appender."""
        if not self.spark.catalog.tableExists(self.name):
            self._create(schema)
        actual = _column_types(self.read().schema)
        expected = _column_types(schema)
        if actual != expected:
            raise ValueError(
                f"table {self.name} has the columns {actual}, not {expected}"
            )
        # Use the table's column order, because some formats resolve columns by position.
        fields = {field.name.lower(): field for field in schema}
        return TableAppender(
            self, StructType([fields[name] for name in actual]), self.layout()
        )

    def layout(self) -> TableLayout:
        details = self._details()
        if (
            details.get("bucket_columns")
            or details.get("provider", "hive").lower() == "hive"
        ):
            raise ValueError(
                f"table {self.name} must be in a Spark file format, without buckets"
            )
        folder = StoragePath(self.spark, details["location"])
        if (folder / "_spark_metadata").exists():
            raise ValueError(
                f"table {self.name} belongs to a file sink, which hides other rows"
            )
        options = {
            k: v
            for k, v in details.get("storage_properties", {}).items()
            if k != "path"
        }
        return TableLayout(
            folder, details["provider"], options, details.get("partition_columns", [])
        )

    def partitions(self) -> list[str]:
        return [
            name for (name,) in self._sql("SHOW PARTITIONS IDENTIFIER(:name)").collect()
        ]

    def partition_folder(self, partition: str) -> StoragePath:
        """Return a partition's current location, which may differ from its default path."""
        return StoragePath(
            self.spark, self._details(_partition_clause(partition))["location"]
        )

    def add_partitions(self, partitions: Sequence[str]) -> None:
        clauses = " ".join(map(_partition_clause, partitions))
        self._sql(f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {clauses}")

    def switch_partition(self, partition: str, folder: StoragePath) -> None:
        """Set a partition's location to ``folder``, atomically for all new readers."""
        location = _quote_literal(folder.absolute())
        self._sql(
            f"ALTER TABLE IDENTIFIER(:name) {_partition_clause(partition)} SET LOCATION {location}"
        )

    def _create(self, schema: StructType) -> None:
        """Create a new table, or register the existing data at ``location`` in the catalog."""
        columns = StructType(
            [StructField(f.name, f.dataType, f.nullable) for f in schema]
        )
        folder = self.location and StoragePath(self.spark, self.location).make_folder()
        is_load_layout = not folder or all(
            name.startswith(_LOAD_FOLDER) for name in folder.names()
        )
        partition_by = [] if is_load_layout else _partition_columns(folder)
        clauses = [f"CREATE TABLE IDENTIFIER(:name) ({columns.toDDL()}) USING parquet"]
        if is_load_layout:
            clauses.append(f"OPTIONS ({_RECURSIVE_LOOKUP_OPTION} 'true')")
        if partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(f'`{name}`' for name in partition_by)})"
            )
        if folder:
            clauses.append(f"LOCATION {_quote_literal(folder.absolute())}")
        self._sql(" ".join(clauses))
        if partition_by:
            self.spark.catalog.recoverPartitions(self.name)

    def _details(self, partition_clause: str = "") -> dict:
        statement = f"DESCRIBE EXTENDED IDENTIFIER(:name) {partition_clause} AS JSON"
        return json.loads(self._sql(statement).collect()[0][0])

    def _sql(self, statement: str) -> DataFrame:
        return self.spark.sql(statement, args={"name": self.name})


@dataclass(frozen=True)
class TableAppender:
    """Appends loads to an existing table and enforces its declared schema."""

    table: Table
    schema: StructType
    layout: TableLayout

    def append(self, df: DataFrame, load_id: str | None = None) -> int | None:
        """Append ``df`` and return the row count. A null in a required field fails the load.

        Idempotent per ``load_id``: a retry writes no duplicates and returns ``None``.
        """
        layout = self.layout
        load_id = load_id or uuid.uuid4().hex
        df = df.select(*map(_conform_field, self.schema))
        if layout.options.get(_RECURSIVE_LOOKUP_OPTION) == "true":
            name = f"{_LOAD_FOLDER}{load_id}"
            row_count = write_load_atomically(
                df, layout.folder, name, **layout.write_options
            )
        else:
            staging = layout.folder / "_loads"
            name = f"load-{load_id}"
            rebalanced_df = df.hint("rebalance", *layout.partition_by)
            row_count = write_load_atomically(
                rebalanced_df, staging, name, **layout.write_options
            )
            if layout.partition_by:
                self._move_partitions(staging / name)
            else:
                (staging / name).move_files(layout.folder)
        self.table.spark.catalog.refreshTable(self.table.name)
        return row_count

    def _move_partitions(self, load_path: StoragePath) -> None:
        # Persist the partition list first, so that a retry also registers those already moved.
        if not (load_path / "_partitions").exists():
            staged = load_path.descendants(len(self.layout.partition_by))
            load_path.add_text(
                "_partitions", json.dumps([name for name in staged if "=" in name])
            )
        partitions = json.loads((load_path / "_partitions").read_text())
        registered = set(self.table.partitions())

        def move_partition(name: str) -> None:
            in_catalog = name in registered
            target = (
                self.table.partition_folder(name)
                if in_catalog
                else self.layout.folder / name
            )
            if target.exists():
                (load_path / name).move_files(target)
            else:
                target.parent().make_folder()
                (load_path / name).rename(target)

        parallel_map(move_partition, partitions)
        if new_partitions := [name for name in partitions if name not in registered]:
            self.table.add_partitions(new_partitions)


def parse_partition_values(partition: str) -> dict[str, str]:
    """Parse a partition path into a mapping of column names to values."""
    return dict(map(unquote, segment.split("=", 1)) for segment in partition.split("/"))


def _partition_columns(folder: StoragePath) -> list[str]:
    """Infer a table's partition columns from its subfolder names."""
    first = next((name for name in folder.names() if "=" in name), None)
    return (
        [*parse_partition_values(first), *_partition_columns(folder / first)]
        if first
        else []
    )


def _partition_clause(partition: str) -> str:
    values = parse_partition_values(partition).items()
    return f"PARTITION ({', '.join(f'`{name}` = {_quote_literal(value)}' for name, value in values)})"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}


def _conform_field(field: StructField) -> Column:
    # File-based tables accept NOT NULL constraints but do not enforce them.
    value = F.col(field.name) if field.nullable else required(field.name)
    return value.cast(field.dataType).alias(field.name)
