"""CLI commands that build streaming jobs. ``--mode`` controls how each job runs."""

from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Literal

from pyspark.sql import SparkSession

from tallybrook.cli.tables import resolve_quarantine_table, destination, source
from tallybrook.functions.times import MINUTE, cutoff_date
from tallybrook.operators.windows import MAX_Z_SCORE
from tallybrook.operators.words import FREQUENCY_THRESHOLD
from tallybrook.sources.dataset import SCHEMAS
from tallybrook.sources.kafka import open_topic
from tallybrook.sources.schemas import parse_schema
from tallybrook.sources.topics import Topic
from tallybrook.sources.versioned import VersionedTable
from tallybrook.sources.warehouse import DEFAULT_DAYS
from tallybrook.streaming import cases, deliveries, means, monitors, transfer, words
from tallybrook.streaming.clocks import NO_LATENESS
from tallybrook.streaming.runner import StreamJob


def minute_means(
    spark: SparkSession,
    *,
    topic: str,
    table: str,
    checkpoint: str,
    quarantine: str | None = None,
    lateness: timedelta = NO_LATENESS,
    batch_limit: int | None = None,
) -> StreamJob:
    """Append per-minute means of a topic's protobuf numbers, windowed by receive time."""
    sink = destination(spark, table)
    quarantine_table = resolve_quarantine_table(spark, table, "quarantine", quarantine)
    messages = open_topic(spark, topic, batch_limit)
    return means.minute_mean_job(messages, sink, quarantine_table, checkpoint, lateness)


def live_means(
    spark: SparkSession,
    *,
    topic: str,
    table: str,
    checkpoint: str,
    quarantine: str | None = None,
) -> StreamJob:
    """Append the mean at the end of each wall-clock minute, even if the topic is idle."""
    sink = destination(spark, table)
    quarantine_table = resolve_quarantine_table(spark, table, "quarantine", quarantine)
    return means.live_mean_job(
        open_topic(spark, topic), sink, quarantine_table, checkpoint
    )


def window_means(
    spark: SparkSession,
    *,
    topic: str,
    table: str,
    checkpoint: str,
    time: Literal["received_at", "published_at"] = "received_at",
    length: timedelta = MINUTE,
    every: timedelta | None = None,
    lateness: timedelta = NO_LATENESS,
    since: datetime | None = None,
    batch_limit: int | None = None,
) -> StreamJob:
    """Append means and window bounds for tumbling or sliding windows."""
    return means.window_mean_job(
        open_topic(spark, topic, batch_limit),
        destination(spark, table),
        checkpoint,
        time=time,
        length=length,
        every=every,
        lateness=lateness,
        since=since,
    )


def backlog_means(
    spark: SparkSession,
    *,
    topic: str,
    table: str,
    checkpoint: str,
    batch_limit: int = 100,
) -> StreamJob:
    """Process an out-of-order backlog in bounded micro-batches and append per-minute means."""
    messages = open_topic(spark, topic, batch_limit)
    return means.backlog_job(messages, destination(spark, table), checkpoint)


def corrected_means(
    spark: SparkSession,
    *,
    topic: str,
    store: str,
    checkpoint: str,
    batch_limit: int | None = None,
) -> StreamJob:
    """Maintain per-minute means by publish time, updating them as late messages arrive."""
    table = VersionedTable(spark, store)
    return means.corrected_mean_job(
        open_topic(spark, topic, batch_limit), table, checkpoint
    )


def deduplicated_means(
    spark: SparkSession,
    *,
    topic: str,
    table: str,
    checkpoint: str,
    lateness: timedelta = NO_LATENESS,
    batch_limit: int | None = None,
) -> StreamJob:
    """Deduplicate redelivered messages and append per-minute means."""
    messages = open_topic(spark, topic, batch_limit)
    sink = destination(spark, table)
    return deliveries.deduplicated_mean_job(messages, sink, checkpoint, lateness)


def publisher_means(
    spark: SparkSession,
    *,
    topic: str,
    table: str,
    checkpoint: str,
    lateness: timedelta = NO_LATENESS,
    batch_limit: int | None = None,
) -> StreamJob:
    """Append each publisher's mean and range per minute."""
    messages = open_topic(spark, topic, batch_limit)
    sink = destination(spark, table)
    return monitors.publisher_mean_job(messages, sink, checkpoint, lateness)


def sessions(
    spark: SparkSession,
    *,
    topic: str,
    table: str,
    checkpoint: str,
    lateness: timedelta = NO_LATENESS,
    gap: timedelta = MINUTE,
    batch_limit: int | None = None,
) -> StreamJob:
    """Append session windows for each publisher."""
    messages = open_topic(spark, topic, batch_limit)
    sink = destination(spark, table)
    return monitors.session_job(messages, sink, checkpoint, lateness, gap)


def alerts(
    spark: SparkSession,
    *,
    topic: str,
    table: str,
    checkpoint: str,
    lateness: timedelta = NO_LATENESS,
    max_z: float = MAX_Z_SCORE,
    batch_limit: int | None = None,
) -> StreamJob:
    """Append an alert for each minute whose mean is a z-score outlier."""
    messages = open_topic(spark, topic, batch_limit)
    sink = destination(spark, table)
    return monitors.alert_job(messages, sink, checkpoint, lateness, max_z)


def distinct_counts(
    spark: SparkSession,
    *,
    topic: str,
    table: str,
    checkpoint: str,
    lateness: timedelta = NO_LATENESS,
    batch_limit: int | None = None,
) -> StreamJob:
    """Append approximate distinct counts of messages and publishers per minute."""
    messages = open_topic(spark, topic, batch_limit)
    sink = destination(spark, table)
    return monitors.distinct_estimate_job(messages, sink, checkpoint, lateness)


def compare_topics(
    spark: SparkSession,
    *,
    proto_topic: str,
    text_topic: str,
    table: str,
    checkpoint: str,
    lateness: timedelta = NO_LATENESS,
    batch_limit: int | None = None,
) -> StreamJob:
    """Append the per-minute means of a protobuf topic and a text topic side by side."""
    topics = open_topic(spark, proto_topic, batch_limit), open_topic(
        spark, text_topic, batch_limit
    )
    return monitors.comparison_job(
        *topics, destination(spark, table), checkpoint, lateness
    )


def late_rows(
    spark: SparkSession, *, topic: str, table: str, checkpoint: str, run_no: int = 1
) -> StreamJob:
    """Capture late messages dropped by one-minute publish-time windows."""
    sink = destination(spark, table)
    return deliveries.late_row_job(open_topic(spark, topic), sink, checkpoint, run_no)


def overdue(
    spark: SparkSession,
    *,
    receipts: str,
    topic: str,
    table: str,
    checkpoint: str,
    limit: timedelta = deliveries.DELIVERY_TIMEOUT,
    batch_limit: int | None = None,
) -> StreamJob:
    """Append publish receipts whose message did not arrive within the delivery timeout."""
    receipt_topic = Topic(spark, receipts, SCHEMAS["publish_receipts"], batch_limit)
    topics = receipt_topic, open_topic(spark, topic, batch_limit)
    return deliveries.overdue_job(*topics, destination(spark, table), checkpoint, limit)


def ingest_text(
    spark: SparkSession,
    *,
    topic: str,
    subscription: str,
    table: str,
    checkpoints: str,
    batch_limit: int | None = None,
) -> StreamJob:
    """Ingest a subscription's deliveries, decoding the payloads as text."""
    messages = open_topic(spark, topic, batch_limit)
    sink = destination(spark, table)
    return transfer.text_ingest_job(messages, subscription, sink, checkpoints)


def load_stream(
    spark: SparkSession,
    *,
    records: str,
    schema_file: Path,
    table: str,
    checkpoint: str,
    quarantine: str | None = None,
    batch_limit: int | None = None,
) -> StreamJob:
    """Stream records from a Parquet directory and append them to a table with a declared schema."""
    schema_json = schema_file.read_text()
    stream_df = Topic(
        spark, records, parse_schema(schema_json).toDDL(), batch_limit
    ).stream()
    sink = destination(spark, table)
    quarantine_table = resolve_quarantine_table(spark, table, "quarantine", quarantine)
    return transfer.load_job(stream_df, schema_json, sink, quarantine_table, checkpoint)


def stamp(
    spark: SparkSession,
    *,
    topic: str,
    table: str,
    checkpoint: str,
    batch_limit: int | None = None,
) -> StreamJob:
    """Record the processing time of each delivery."""
    messages = open_topic(spark, topic, batch_limit)
    return transfer.processing_time_job(messages, destination(spark, table), checkpoint)


def publish_stream(
    spark: SparkSession,
    *,
    numbers: str,
    topic: str,
    checkpoint: str,
    encoding: Literal["proto", "text"] = "text",
    refused: str | None = None,
    batch_limit: int | None = None,
) -> StreamJob:
    """Stream numbers from a Parquet directory and publish them to a topic."""
    stream_df = Topic(spark, numbers, SCHEMAS["outbound_numbers"], batch_limit).stream()
    quarantine_table = resolve_quarantine_table(spark, topic, "refused", refused)
    return transfer.publish_job(
        stream_df, open_topic(spark, topic), quarantine_table, checkpoint, encoding
    )


def relay(
    spark: SparkSession,
    *,
    text_topic: str,
    proto_topic: str,
    checkpoint: str,
    quarantine: str | None = None,
    batch_limit: int | None = None,
) -> StreamJob:
    """Republish numbers from a text topic as protobuf messages."""
    topics = open_topic(spark, text_topic, batch_limit), open_topic(spark, proto_topic)
    quarantine_table = resolve_quarantine_table(
        spark, proto_topic, "quarantine", quarantine
    )
    return transfer.relay_job(*topics, quarantine_table, checkpoint)


def watch_words(
    spark: SparkSession,
    *,
    folder: str,
    store: str,
    checkpoint: str,
    above: int = FREQUENCY_THRESHOLD,
    batch_limit: int | None = None,
) -> StreamJob:
    """Maintain frequent word counts as text files arrive in a directory."""
    table = VersionedTable(spark, store)
    return words.frequent_word_job(folder, table, checkpoint, above, batch_limit)


def daily_words(
    spark: SparkSession,
    *,
    files: str,
    store: str,
    checkpoint: str,
    batch_limit: int | None = None,
) -> StreamJob:
    """Count words by file modification date, from a Parquet directory with one row per file."""
    stream_df = Topic(spark, files, SCHEMAS["text_files"], batch_limit).stream()
    return words.daily_word_job(stream_df, VersionedTable(spark, store), checkpoint)


def revised_means(
    spark: SparkSession,
    *,
    reports: str,
    revisions: str,
    store: str,
    checkpoint: str,
    days: int = DEFAULT_DAYS,
    run_date: date | None = None,
    batch_limit: int | None = None,
) -> StreamJob:
    """Maintain mean daily cases per location as revisions arrive in a Parquet directory."""
    stream_df = Topic(spark, revisions, SCHEMAS["case_revisions"], batch_limit).stream()
    table = VersionedTable(spark, store)
    cutoff = cutoff_date(run_date, days)
    return cases.revised_mean_job(
        source(spark, reports), stream_df, table, checkpoint, cutoff
    )


COMMANDS = (
    minute_means,
    live_means,
    window_means,
    backlog_means,
    corrected_means,
    deduplicated_means,
    publisher_means,
    sessions,
    alerts,
    distinct_counts,
    compare_topics,
    late_rows,
    overdue,
    ingest_text,
    load_stream,
    stamp,
    publish_stream,
    relay,
    watch_words,
    daily_words,
    revised_means,
)
