"""Streaming word counts over incoming text files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybrook.functions.times import utc_date
from tallybrook.operators.words import (
    FREQUENCY_THRESHOLD,
    count_words,
    filter_frequent,
    explode_words_with_last_flag,
)
from tallybrook.sources.text_files import stream_lines
from tallybrook.sources.versioned import VersionedTable, hash_buckets
from tallybrook.streaming.runner import BatchId, Stage, StateSize, StreamJob

DAILY_SCHEMA = "file_date DATE, word STRING, n BIGINT, n_files BIGINT"
# Estimated cost of opening a file, as the bytes of text that could be processed in the same time.
FILE_COST_BYTES = 4096


def frequent_word_job(
    input_dir: str,
    table: VersionedTable,
    checkpoint: str,
    above: int = FREQUENCY_THRESHOLD,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Stream text files from a directory into a table of words seen more than ``above`` times.

    Any word may cross the threshold later, so all counts are kept in on-disk state. Each
    micro-batch upserts only the frequent words whose count changed.
    """
    spark = table.spark
    table.create_if_missing(
        "word STRING, n BIGINT", hash_buckets(spark, "word"), ["word"]
    )
    frequent_words = filter_frequent(
        count_words(stream_lines(spark, input_dir, files_per_batch)), above
    )

    def write_batch(updated_counts: DataFrame, _) -> None:
        table.patch(updated_counts, ["word"])

    stage = Stage("counts", frequent_words, write_batch, StateSize.PER_KEY, "update")
    return StreamJob(checkpoint, [stage], file_cost=FILE_COST_BYTES)


def daily_word_job(
    files: DataFrame, table: VersionedTable, checkpoint: str
) -> StreamJob:
    """Count words per UTC day in a stream of ``(modified_at, body)``, including late files.

    Lateness is unbounded, so streaming state would duplicate the whole table. Instead, each
    micro-batch is merged into the affected date partitions, and its batch ID is recorded in the
    same atomic commit to make replays idempotent.
    """
    table.create_if_missing(DAILY_SCHEMA, "file_date", ["word"])

    def write_batch(batch: DataFrame, batch_id: BatchId) -> None:
        base_version = table.version()
        if base_version.marks.get(batch_id.writer, -1) >= batch_id.number:
            return
        partitions = table.partitions_of(batch)
        increments = explode_words_with_last_flag(
            batch, "body", keep=["file_date"]
        ).select(
            "file_date",
            "word",
            F.lit(1).alias("n"),
            F.col("is_last").cast("long").alias("n_files"),
        )
        counts = (
            table.read(partitions)
            .unionByName(increments)
            .groupBy("file_date", "word")
            .agg(F.sum("n").alias("n"), F.sum("n_files").alias("n_files"))
        )
        table.replace(
            counts,
            partitions,
            marks={batch_id.writer: batch_id.number},
            base=base_version,
        )

    dated_files = files.select(utc_date("modified_at").alias("file_date"), "body")
    return StreamJob(checkpoint, [Stage("counts", dated_files, write_batch)])
