"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this encoding lets timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Compressed input size for a task that buffers all its rows, which can be 100x larger in memory.
TASK_BYTES = 16 * 1024 * 1024


def build_session(
    app_name: str = "tallybrook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources are left to ``spark-submit``."""
    settings = {**_DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def local_settings(cores: int) -> dict[str, str]:
    """Return :func:`build_session` settings tuned for small inputs in local mode."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # Allow files of a few megabytes to be split across all cores.
        "spark.sql.files.openCostInBytes": str(128 * 1024),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        # Allow streaming queries, which run in cloned sessions, to share compiled code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_width(spark: SparkSession) -> int:
    """Return the partition count for streaming state and buckets, which Spark cannot resize."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else partitions
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def cap_size_setting(spark: SparkSession, key: str, max_bytes: int) -> dict[str, str]:
    """Return a setting for :func:`overridden` that caps the configured size at ``max_bytes``."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return {key: str(min(max_bytes, java_utils.byteStringAsBytes(spark.conf.get(key))))}


def small_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return a setting that keeps input splits small enough to sort or group in memory."""
    return cap_size_setting(spark, "spark.sql.files.maxPartitionBytes", TASK_BYTES)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the block exits; partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallybrook-")
    if urlsplit(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, for large results or column pruning.

    The upstream shuffle files are cleaned up as soon as the write completes.
    """
    return materialize_to(rows, new_scratch_path(rows.sparkSession, label))


def materialize_to(rows: DataFrame, path: str) -> DataFrame:
    """Like :func:`stored`, but write to ``path``, which must not already exist."""
    spark = rows.sparkSession
    with overridden(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
