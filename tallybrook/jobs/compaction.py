"""Compact the small files that frequent appends create in a partitioned table."""

import logging
import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybrook.sources.storage import parallel_map
from tallybrook.sources.tables import NULL_PARTITION, Table, parse_partition_values

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 1024 * 1024
# Limits the broadcast size and the work lost if the job is interrupted.
PARTITIONS_PER_BATCH = 1000


def compact_table(table: Table, target_bytes: int = TARGET_BYTES) -> list[str]:
    """Rewrite partitions with too many or oversized files and return their old locations.

    Rows are copied to a new directory before the partition location is updated in the catalog, so
    an interruption never loses or duplicates rows and running queries can still read their files.
    Old directories are left for a retention job. A partition that is written to during the copy is
    skipped; this check is not a lock, so pause writers to the partitions being compacted.
    """
    if target_bytes < 1 or not table.layout().partition_by:
        raise ValueError(
            "compaction needs a partitioned table and a positive file size"
        )
    partitions = table.partitions()
    replaced_paths = []
    for start in range(0, len(partitions), PARTITIONS_PER_BATCH):
        replaced_paths += _compact_partitions(
            table, partitions[start : start + PARTITIONS_PER_BATCH], target_bytes
        )
    log.info(
        "compacted %d of the %d partitions of %s",
        len(replaced_paths),
        len(partitions),
        table.name,
    )
    return replaced_paths


def _compact_partitions(
    table: Table, partitions: list[str], target_bytes: int
) -> list[str]:
    locations = dict(zip(partitions, parallel_map(table.partition_folder, partitions)))
    file_sizes = dict(
        zip(
            partitions,
            parallel_map(
                lambda partition: locations[partition].file_sizes(), partitions
            ),
        )
    )
    target_file_counts = {}
    for partition, sizes in file_sizes.items():
        n_files = max(1, math.ceil(sum(sizes.values()) / target_bytes))
        if len(sizes) > n_files or max(sizes.values(), default=0) > 2 * target_bytes:
            target_file_counts[partition] = n_files
    if not target_file_counts:
        return []

    layout = table.layout()
    output_dir = layout.folder / f"_compacted/{uuid.uuid4().hex}"
    table.spark.catalog.refreshTable(table.name)
    _repartition_by_file_count(table.read(), target_file_counts).write.save(
        output_dir.path, **layout.write_options
    )
    replaced_paths = []
    for partition in target_file_counts:
        if locations[partition].names() == sorted(file_sizes[partition]):
            table.switch_partition(partition, (output_dir / partition).make_folder())
            replaced_paths.append(locations[partition].path)
    return replaced_paths


def _repartition_by_file_count(
    df: DataFrame, target_file_counts: dict[str, int]
) -> DataFrame:
    """Filter to the given partitions and repartition each evenly, with one task per output file."""
    dtypes = dict(df.dtypes)
    assignments = []
    n_tasks = 0
    for partition, n_files in target_file_counts.items():
        partition_cols, values = zip(*parse_partition_values(partition).items())
        assignments.append(
            (*(None if v == NULL_PARTITION else v for v in values), n_tasks, n_files)
        )
        n_tasks += n_files
    for index, column in enumerate(partition_cols):
        filter_values = [
            F.lit(value).cast(dtypes[column])
            for value in {entry[index] for entry in assignments}
        ]
        df = df.filter(F.col(column).isin(filter_values) | F.col(column).isNull())

    fields = ", ".join(f"value_{index} STRING" for index in range(len(partition_cols)))
    typed_cols = (
        F.col(f"value_{i}").cast(dtypes[name]).alias(name)
        for i, name in enumerate(partition_cols)
    )
    task_ranges = df.sparkSession.createDataFrame(
        assignments, f"{fields}, first_task INT, n_tasks INT"
    )
    task_ranges = task_ranges.select(
        F.struct(*typed_cols).alias("partition"), "first_task", "n_tasks"
    )
    keyed = df.select(
        F.struct("*").alias("row"), F.struct(*partition_cols).alias("partition")
    )
    task_id = F.col("first_task") + F.pmod(
        F.hash(F.monotonically_increasing_id()), "n_tasks"
    )
    assigned = keyed.join(F.broadcast(task_ranges), "partition").select(
        "row", task_id.alias("task")
    )
    return assigned.repartitionById(n_tasks, "task").select("row.*")
