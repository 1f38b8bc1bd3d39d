"""Path utilities for the Hadoop-compatible file system that Spark is configured with.

This module only handles listings, renames and small metadata files; data is always read and
written by Spark. It never deletes or overwrites a file.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# By default, a file stream ignores new files modified more than a week before the newest one.
ANY_FILE_AGE = {"maxFileAge": "36500d"}
HIDDEN_PREFIXES = ("_", ".")
_COMMIT_FOLDER = "committed="
_MAX_PARALLEL_CALLS = 8


class StoragePath:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("a path must not be empty")
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    @cached_property
    def _java(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._java.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def parent(self) -> StoragePath:
        return StoragePath(self.spark, self.path.rpartition("/")[0])

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._java).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._java)

    def make_folder(self) -> StoragePath:
        if not self.exists():
            self._file_system.mkdirs(self._java)
        return self

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        paths = self._paths(self._file_system.listStatus(self._java))
        names = (path.rpartition("/")[2] for path in paths)
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each entry in :meth:`names`."""
        statuses = self._file_system.listStatus(self._java) if self.exists() else []
        sizes = {status.getPath().getName(): status.getLen() for status in statuses}
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(HIDDEN_PREFIXES)
        }

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the absolute paths, including hidden ones."""
        return self._paths(self._file_system.globStatus(self._java))

    def descendants(self, depth: int) -> list[str]:
        """Return the relative paths of the entries exactly ``depth`` levels below this folder."""
        if depth == 1:
            return self.names()
        return [
            f"{a}/{b}" for a in self.names() for b in (self / a).descendants(depth - 1)
        ]

    def _paths(self, statuses) -> list[str]:
        """Convert file statuses to paths, fetching them from the JVM as a single string."""
        if not statuses:
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = getattr(self.spark._jvm, "scala.Predef").genericWrapArray(paths)
        return listing.mkString("\0").split("\0")

    def move_files(self, target: StoragePath) -> None:
        """Move this folder's files into ``target``, which must not contain the same names."""
        parallel_map(lambda name: (self / name).rename(target / name), self.names())

    def rename(self, target: StoragePath) -> None:
        """Move to a path that does not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._java, target._java):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._java)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically write a new text file to this folder."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._java, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self / name)


def parallel_map(func: Callable, items: Iterable) -> list:
    """Map ``func`` over ``items`` in a thread pool, for I/O-bound file system or catalog calls."""
    items = list(items)
    if len(items) < 2:
        return list(map(func, items))
    with ThreadPoolExecutor(_MAX_PARALLEL_CALLS) as pool:
        return list(pool.map(func, items))


def write_load_atomically(
    df: DataFrame, folder: StoragePath, name: str, timed: bool = False, **options
) -> int | None:
    """Write ``df`` to the subfolder ``name`` atomically and idempotently.

    The format is Parquet unless the writer ``options`` override it. If ``timed``, the commit
    timestamp is encoded in the path for :func:`commit_time` to read.

    Returns the number of rows written, or ``None`` if the load was already committed.
    """
    if "/" in name or ":" in name:
        raise ValueError(f"a load id must be usable as a file name: {name!r}")
    # Commit empty loads under a hidden name so that readers skip them.
    target = folder / name
    hidden_target = folder / f"_{name}"
    if target.exists() or hidden_target.exists():
        return None
    staging_path = folder / f"_draft-{uuid.uuid4().hex}"
    data_path = staging_path / "rows" if timed else staging_path
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("n"))
    observed_df.write.save(data_path.path, **{"format": "parquet", **options})
    row_count = observation.get["n"]
    if timed:
        data_path.rename(staging_path / f"{_COMMIT_FOLDER}{time.time_ns() // 1000}")
    staging_path.rename(target if row_count else hidden_target)
    return row_count


def commit_time() -> Column:
    """Parse the commit timestamp from a row's file path; null unless the load was ``timed``."""
    path_suffix = F.substring_index("_metadata.file_path", f"/{_COMMIT_FOLDER}", -1)
    return F.timestamp_micros(F.substring_index(path_suffix, "/", 1).try_cast("long"))
