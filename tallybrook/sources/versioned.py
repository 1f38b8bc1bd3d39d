"""Versioned, partitioned Parquet tables with atomic updates.

Overwriting partitions in place would lose data if a job failed mid-write. Updates are therefore
copy-on-write: affected partitions are written to a new folder and committed by a numbered manifest
that records each partition's location. Readers never see a partial commit.

Updates to a few keys spread across all partitions are cheaper as a patch, which is merged on read.
Patches are compacted into the base partitions once there are more than ``MAX_PATCHES``.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.operators.groups import (
    latest_per_key,
    split_anti_join,
    semi_join_keys,
    anti_join_keys,
)
from tallybrook.session import (
    TASK_BYTES,
    cap_size_setting,
    cached,
    overridden,
    shuffle_width,
    small_split_settings,
)
from tallybrook.sources.storage import StoragePath

# Writes to more partitions than this are rebalanced even if ``bulky``, to avoid small files.
MAX_FILES_PER_TASK = 24
MAX_PATCHES = 16


def hash_buckets(spark: SparkSession, column: str) -> str:
    """Return a hash partition expression for tables without a natural partition column.

    Several tasks can write one bucket, so there are fewer buckets than shuffle partitions.
    """
    return f"pmod(xxhash64({column}), {max(2, shuffle_width(spark) // 8)})"


def utc_days(column: str) -> str:
    """Return a partition expression for the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))"


def epoch_hours(column: str) -> str:
    """Return a partition expression for a timestamp's whole hours since the epoch."""
    return f"floor(unix_seconds({column}) / 3600)"


@dataclasses.dataclass(frozen=True)
class Version:
    """The manifest of one table snapshot. ``marks`` holds job progress markers."""

    number: int
    schema: str
    partition_by: str
    sort_by: list[str]
    hidden_if: str | None
    folders: dict[str, str] = dataclasses.field(default_factory=dict)
    marks: dict[str, int] = dataclasses.field(default_factory=dict)
    patches: list[dict[str, str]] = dataclasses.field(default_factory=list)
    patch_key: list[str] = dataclasses.field(default_factory=list)

    def partitions(self) -> set[str]:
        return set(self.folders).union(*self.patches)


class VersionedTable:
    """A folder of Parquet partitions that are replaced atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = StoragePath(spark, path)
        self._versions = self._root / "versions"
        self._data = self._root / "data"
        self._last_seen = -1

    def exists(self) -> bool:
        return (self._versions / _file_name(0)).exists()

    def create_if_missing(
        self,
        schema: str,
        partition_by: str,
        sort_by: Sequence[str] = (),
        hidden_if: str | None = None,
    ) -> VersionedTable:
        """Create an empty table if none exists. An existing table keeps its data and layout.

        ``partition_by`` is a low-cardinality SQL expression that yields dates or integers, such
        as a day or a bucket. ``sort_by`` sorts the rows within each file for faster lookups.
        ``hidden_if`` names a boolean column that marks tombstones, which are filtered out on read.
        """
        if not self.exists():
            self._record(Version(0, schema, partition_by, list(sort_by), hidden_if))
        elif self.version().schema != schema:
            raise ValueError(
                f"the table in {self._root} does not have the columns {schema}"
            )
        return self

    def version(self, number: int | None = None) -> Version:
        """Load the given version, or the latest by default."""
        name = _file_name(self._latest_number() if number is None else number)
        return Version(**json.loads((self._versions / name).read_text()))

    def read(
        self, partitions: Iterable[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default) without listing or opening other files."""
        version = version or self.version()
        df = self.read_all(partitions, version)
        tombstone_col = version.hidden_if
        return (
            df.filter(~F.col(tombstone_col)).drop(tombstone_col)
            if tombstone_col
            else df
        )

    def read_all(
        self, partitions: Iterable[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include tombstones and their flag column."""
        version = version or self.version()
        selected_partitions = (
            version.partitions() if partitions is None else set(partitions)
        )

        def scan(folders: Mapping[str, str]) -> DataFrame:
            paths = [
                self._path(folders, name)
                for name in folders
                if name in selected_partitions
            ]
            return self.spark.read.schema(version.schema).parquet(*paths)

        base_df = scan(version.folders)
        key = version.patch_key
        if not version.patches:
            return base_df
        patch_dfs = (
            scan(p).withColumn("patch", F.lit(i)) for i, p in enumerate(version.patches)
        )
        updates_df = reduce(DataFrame.union, patch_dfs)
        unchanged_df = anti_join_keys(base_df, updates_df.select(key))
        return unchanged_df.union(
            latest_per_key(updates_df, key, ["patch"]).drop("patch")
        )

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition name."""
        return _partition_name(self.version())

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names for the rows in ``df``."""
        names_df = df.select(_partition_name(self.version())).distinct()
        return [name for (name,) in names_df.collect()]

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        marks: Mapping[str, int] | None = None,
        base: Version | None = None,
        bulky: bool = False,
        carried: DataFrame | None = None,
    ) -> None:
        """Overwrite ``partitions`` (the whole table by default) with ``df``.

        ``base`` is the version that ``df`` was derived from. If another writer has committed
        since, this raises ``FileExistsError`` instead of overwriting that commit.

        Rows are rebalanced before they are sorted and written, because a small compressed file
        can hold many rows. Set ``bulky`` to skip the shuffle for data that compresses poorly.
        ``carried`` holds additional rows, filtered from the existing files of ``partitions``.
        They are already balanced and sorted, so they are copied file by file.
        """
        base = base or self.version()
        number = base.number + 1
        replaced = base.partitions() if partitions is None else set(partitions)
        is_high_fanout = partitions is None or len(replaced) > MAX_FILES_PER_TASK
        folder = f"{number}-{uuid.uuid4().hex}"
        new_folders = self._write(
            df, base, folder, rebalance=is_high_fanout or not bulky
        )
        if carried is not None:
            new_folders |= self._carry_over(carried, base, folder)
        unchanged_folders = _exclude_partitions(base.folders, replaced)
        if conflicts := (base.partitions() - replaced) & new_folders.keys():
            raise ValueError(
                f"rows fall into partitions that are not replaced: {sorted(conflicts)}"
            )
        marks = {**base.marks, **(marks or {})}
        patches = [
            rest
            for patch in base.patches
            if (rest := _exclude_partitions(patch, replaced))
        ]
        changes = {
            "folders": unchanged_folders | new_folders,
            "patches": patches,
            "marks": marks,
        }
        self._record(dataclasses.replace(base, number=number, **changes))

    def patch(
        self, df: DataFrame, key: Sequence[str], marks: Mapping[str, int] | None = None
    ) -> None:
        """Upsert ``df`` as a merge-on-read patch. All patches must use the same key."""
        base = self.version()
        if not base.partitions():
            self.replace(df, marks=marks, base=base)
            return
        number = base.number + 1
        marks = {**base.marks, **(marks or {})}
        new_patch = self._write(
            df, base, f"{number}-{uuid.uuid4().hex}", rebalance=True
        )
        patches = [patch for patch in (*base.patches, new_patch) if patch]
        changes = {"patches": patches, "patch_key": list(key), "marks": marks}
        self._record(new_version := dataclasses.replace(base, number=number, **changes))
        if len(patches) > MAX_PATCHES:
            affected = set().union(*patches)
            self.replace(
                self.read_all(affected, new_version), affected, base=new_version
            )

    def patch_latest(
        self, df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> None:
        """Like :meth:`upsert_latest`, but write only new and updated rows, as a patch.

        Rows are compared on ``key`` and ``order`` alone, so no other table columns are read.
        """
        rank_cols = [*key, *order]
        with cached(latest_per_key(df.select(rank_cols), key, order)) as source_df:
            target_df = semi_join_keys(
                self.read_all().select(rank_cols), source_df.select(*key)
            )
            # Ties go to the existing row, so replaying a load writes no rows.
            union_df = target_df.withColumn("is_stored", F.lit(True)).unionByName(
                source_df, True
            )
            updates_df = latest_per_key(union_df, key, order).filter(
                "is_stored IS NULL"
            )
            with cached(updates_df.select(rank_cols)) as updates_df:
                self.patch(
                    semi_join_keys(df, updates_df).dropDuplicates(list(key)), key
                )

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same key.

        The key must be non-null and must determine the partition.
        """
        base = self.version()
        if not base.partitions():
            self.replace(df, base=base)
        elif affected := self.partitions_of(df):
            unchanged_df = self.read_all(affected, base).join(
                df, list(key), "left_anti"
            )
            self.replace(unchanged_df.unionByName(df), affected, base=base)

    def upsert_latest(
        self, df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> list[str]:
        """Like :meth:`upsert`, but keep the row with the highest ``order`` for each key.

        Existing rows are ranked too, so duplicate and stale input has no effect. Existing rows
        with a null in ``order`` are replaced by any match. Returns the rewritten partitions.
        """
        base = self.version()
        affected = self.partitions_of(df)
        if affected:
            target_df = self.read_all(affected, base)
            # Unlike dropna, this filter is pushed down, so the scan skips files with no candidates.
            non_null_df = target_df.filter(
                reduce(and_, (F.col(name).isNotNull() for name in order))
            )
            union_df = non_null_df.dropna(subset=list(order)).unionByName(df)
            with cached(latest_per_key(union_df, key, order)) as latest_df:
                if base.patches:
                    carried, unchanged_df = None, anti_join_keys(
                        target_df, latest_df.select(*key)
                    )
                else:
                    carried, unchanged_df = split_anti_join(
                        target_df, latest_df.select(*key)
                    )
                self.replace(
                    unchanged_df.unionByName(latest_df),
                    affected,
                    base=base,
                    carried=carried,
                )
        return affected

    def superseded_folders(self, keep_versions: int = 10) -> list[str]:
        """List the partition folders not referenced by the latest ``keep_versions`` versions.

        The table never deletes files; cleanup is left to a retention job.
        """
        latest = self.version().number
        recent = [
            self.version(n)
            for n in range(max(0, latest - keep_versions + 1), latest + 1)
        ]
        layers = [
            layer for version in recent for layer in (version.folders, *version.patches)
        ]
        referenced = {self._path(layer, name) for layer in layers for name in layer}
        eligible = [
            name for name in self._data.names() if int(name.split("-")[0]) <= latest
        ]
        candidates = (
            self._data / f / name for f in eligible for name in (self._data / f).names()
        )
        return [folder.path for folder in candidates if folder.path not in referenced]

    def _latest_number(self) -> int:
        """Find the latest version by exponential search; streams commit too many to list."""
        step = 1
        while step:
            if (self._versions / _file_name(self._last_seen + step)).exists():
                self._last_seen, step = self._last_seen + step, 2 * step
            else:
                step //= 2
        if self._last_seen < 0:
            raise FileNotFoundError(f"there is no table in {self._root}")
        return self._last_seen

    def _write(
        self, df: DataFrame, base: Version, folder: str, rebalance: bool
    ) -> dict[str, str]:
        """Write ``df`` to a new folder and return the partition-to-folder mapping."""
        df = df.withColumn("part", _partition_name(base))
        # In a stream, the DataFrame's session may be a clone of the one that reads the table.
        session = df.sparkSession
        conf = cap_size_setting(
            session, "spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES
        )
        # Stateful streams disable AQE; without it, every task writes a file to every partition.
        conf["spark.sql.adaptive.enabled"] = "true"
        with overridden(self.spark, small_split_settings(self.spark)), overridden(
            session, conf
        ):
            if rebalance:
                df = df.hint("rebalance", "part")
            sorted_df = df.sortWithinPartitions("part", *base.sort_by)
            sorted_df.write.partitionBy("part").parquet((self._data / folder).path)
        return self._partitions_in(folder)

    def _carry_over(self, df: DataFrame, base: Version, folder: str) -> dict[str, str]:
        """Copy rows from the table's existing files to a new folder without a shuffle or sort."""
        copy_conf = {
            **small_split_settings(self.spark),
            # Read one file per task, so that its rows are sorted and belong to one partition.
            "spark.sql.files.openCostInBytes": str(TASK_BYTES),
            # Without concurrent writers, Spark would still sort each task's rows by partition.
            "spark.sql.maxConcurrentOutputFileWriters": str(MAX_FILES_PER_TASK),
        }
        with overridden(self.spark, copy_conf):
            writer = df.withColumn("part", _partition_name(base)).write.mode("append")
            writer.partitionBy("part").parquet((self._data / folder).path)
        return self._partitions_in(folder)

    def _partitions_in(self, folder: str) -> dict[str, str]:
        return {
            name.removeprefix("part="): folder for name in (self._data / folder).names()
        }

    def _path(self, folders: Mapping[str, str], partition: str) -> str:
        return f"{self._data}/{folders[partition]}/part={partition}"

    def _record(self, version: Version) -> None:
        manifest = json.dumps(dataclasses.asdict(version))
        self._versions.add_text(_file_name(version.number), manifest)


def _exclude_partitions(
    folders: Mapping[str, str], partitions: set[str]
) -> dict[str, str]:
    return {name: folder for name, folder in folders.items() if name not in partitions}


def _file_name(number: int) -> str:
    return f"{number:012d}.json"


def _partition_name(version: Version) -> Column:
    return F.expr(f"coalesce(string({version.partition_by}), 'none')")
