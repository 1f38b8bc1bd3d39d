"""Streaming jobs that handle duplicate, late and missing message deliveries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybrook.functions.times import MINUTE, to_micros, period_number, truncate
from tallybrook.operators.messages import (
    valid_numbers,
    with_number,
    with_processing_time,
)
from tallybrook.operators.windows import time_window, with_window_bounds
from tallybrook.sources.storage import StoragePath
from tallybrook.sources.tables import Table
from tallybrook.sources.topics import Topic
from tallybrook.sources.versioned import VersionedTable, utc_days
from tallybrook.streaming.clocks import NO_LATENESS, DrainClock
from tallybrook.streaming.means import closed_window_job
from tallybrook.streaming.runner import BatchId, Stage, StateSize, StreamJob

DELIVERY_TIMEOUT = timedelta(minutes=10)
OVERDUE_SCHEMA = (
    "receipt_id BIGINT, publisher_id BIGINT, message_id STRING, deadline TIMESTAMP"
)
_SUBTOTAL_SCHEMA = "minute TIMESTAMP, n BIGINT, total DOUBLE"
# Sentinel in epoch microseconds, earlier than any timestamp.
_MIN_TIMESTAMP = -(2**63)


def deduplicated_mean_job(
    topic: Topic, table: Table, checkpoint: str, lateness: timedelta = NO_LATENESS
) -> StreamJob:
    """Append per-minute means of deduplicated messages, keeping each one's first delivery.

    The first stage deduplicates without a time limit, so it keeps on-disk state for every
    message it has seen. It emits only a count and sum per batch and minute, which the second
    stage aggregates until the window closes.
    """
    subtotals = Topic(topic.spark, f"{checkpoint}/subtotals", _SUBTOTAL_SCHEMA).create()

    def write_subtotals(batch_df: DataFrame, batch_id: BatchId) -> None:
        by_minute = batch_df.groupBy(truncate("received_at", MINUTE).alias("minute"))
        total = F.sum(F.col("number").cast("double"))
        subtotals.append(
            by_minute.agg(F.count("*").alias("n"), total.alias("total")), str(batch_id)
        )

    def merge_subtotals(subtotals_df: DataFrame) -> DataFrame:
        means = subtotals_df.groupBy(time_window("minute")).agg(
            F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean")
        )
        return with_window_bounds(means).drop("window_end")

    deduplicated = _first_deliveries(with_number(topic.stream())).filter(
        F.col("number").isNotNull()
    )
    dedup_stage = Stage(
        "first_deliveries", deduplicated, write_subtotals, StateSize.PER_KEY, "update"
    )
    job = closed_window_job(
        subtotals,
        table,
        checkpoint,
        merge_subtotals,
        prepare=None,
        time="minute",
        lateness=lateness,
    )
    return job.fed_by(dedup_stage, topic)


def _first_deliveries(numbers: DataFrame) -> DataFrame:
    """Emit each message's earliest delivery in the batch where it first appears (update mode).

    ``dropDuplicates`` would keep an arbitrary delivery within a batch. An aggregation keeps
    the earliest, and also combines duplicates map-side before the shuffle.
    """
    return (
        with_processing_time(numbers)
        .groupBy("message_id")
        .agg(
            F.min("received_at").alias("received_at"),
            F.min_by("number", "received_at").alias("number"),
            (F.min("processed_at") == F.max("processed_at")).alias("is_new"),
        )
        .filter("is_new")
        .select("received_at", "number")
    )


def late_row_job(topic: Topic, table: Table, checkpoint: str, run_no: int) -> StreamJob:
    """Capture the valid messages that one-minute publish-time windows drop as late.

    Spark reports only a count of dropped rows, so this job tracks the watermark itself: the
    max publish time of all previous batches, saved alongside the checkpoint after each batch.
    ``run_no`` tags the rows written by this run.
    """
    if topic.is_limited:
        raise ValueError(
            "lateness is judged load by load, so the topic must have no batch limit"
        )
    numbers = valid_numbers(topic.stream()).select(
        "message_id", "published_at", "number", F.lit(run_no).alias("run_no")
    )
    late_sink = table.appender(numbers.schema)
    watermark_dir = StoragePath(topic.spark, checkpoint) / "watermarks"
    window_end = (period_number("published_at", MINUTE) + 1) * to_micros(MINUTE)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        current_path, previous_path = (
            watermark_dir / str(batch_id.number - lag) for lag in (0, 1)
        )
        if current_path.exists():
            return
        watermark = (
            int(previous_path.read_text()) if batch_id.number else _MIN_TIMESTAMP
        )
        observation = Observation()
        next_watermark = _max_time_micros("published_at", at_least=watermark).alias(
            "moved"
        )
        late_df = batch_df.observe(observation, next_watermark).filter(
            window_end <= watermark
        )
        was_evaluated = late_sink.append(late_df, str(batch_id)) is not None
        watermark = (
            observation.get["moved"]
            if was_evaluated
            else batch_df.agg(next_watermark).first()[0]
        )
        watermark_dir.add_text(str(batch_id.number), str(watermark))

    return StreamJob(checkpoint, [Stage("late_rows", numbers, write_batch)])


def overdue_job(
    receipts: Topic,
    deliveries: Topic,
    table: Table,
    checkpoint: str,
    timeout: timedelta = DELIVERY_TIMEOUT,
) -> StreamJob:
    """Append each receipt whose message was not received within ``timeout`` of being sent.

    A stream-stream join would match every receipt of a message with each of its redeliveries.
    Instead, the state holds one row per message with its first delivery time, and each batch
    looks up its own message IDs. Unmatched receipts are buffered in a table alongside the
    checkpoint until delivery event time passes their deadline, or the job is drained.
    """
    clock = DrainClock(
        checkpoint, [(deliveries, "received_at"), (receipts, "sent_at")], timeout
    )
    overdue_sink = table.appender(StructType.fromDDL(OVERDUE_SCHEMA))
    pending_table = VersionedTable(table.spark, f"{checkpoint}/waiting")
    pending_table.create_if_missing(OVERDUE_SCHEMA, utc_days("deadline"))

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        snapshot = pending_table.version()
        if snapshot.marks.get("batch", -1) >= batch_id.number:
            return
        ticks = (
            batch_df.filter(F.col("message_id").isNull()) if clock.is_held else batch_df
        )
        watermark = ticks.agg(
            _max_time_micros("tick_at", snapshot.marks.get("now", _MIN_TIMESTAMP))
        ).first()[0]
        unmatched_df = _unmatched_receipts(
            pending_table.read(version=snapshot), batch_df
        )
        is_overdue = F.unix_micros("deadline") < watermark
        overdue_sink.append(unmatched_df.filter(is_overdue), str(batch_id))
        pending_table.replace(
            unmatched_df.filter(~is_overdue),
            marks={"batch": batch_id.number, "now": watermark},
        )

    delivered = clock.watch(deliveries.stream(), 0)
    sent = clock.watch(receipts.stream(), 1)
    events = _receipts_and_lookups(sent, delivered, timeout)
    events = events.unionByName(clock.ticks(), allowMissingColumns=True)
    return StreamJob(
        checkpoint,
        [Stage("overdue", events, write_batch, StateSize.PER_KEY, "update")],
        clock,
    )


def _receipts_and_lookups(
    receipts: DataFrame, deliveries: DataFrame, timeout: timedelta
) -> DataFrame:
    """Union new receipts with one ``delivered_at`` lookup row per message ID in either input."""
    sent = receipts.filter(F.col("message_id").isNotNull()).select(
        "receipt_id",
        "publisher_id",
        "message_id",
        F.timestamp_micros(F.unix_micros("sent_at") + to_micros(timeout)).alias(
            "deadline"
        ),
    )
    lookups = (
        deliveries.select("message_id", "received_at")
        .unionByName(sent.select("message_id"), allowMissingColumns=True)
        .groupBy("message_id")
        .agg(
            F.min("received_at").alias("delivered_at"),
            F.max("received_at").alias("tick_at"),
        )
    )
    return sent.unionByName(lookups, allowMissingColumns=True)


def _unmatched_receipts(pending_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return pending and new receipts that have no known delivery by their deadline."""
    new_receipts = batch_df.filter(F.col("receipt_id").isNotNull()).select(
        *pending_df.columns
    )
    delivered = batch_df.filter(F.col("delivered_at").isNotNull()).select(
        F.col("message_id").alias("delivered_id"), "delivered_at"
    )
    delivered_on_time = F.expr("message_id = delivered_id AND delivered_at <= deadline")
    return pending_df.union(new_receipts).join(
        delivered, delivered_on_time, "left_anti"
    )


def _max_time_micros(time_col: str, at_least: int) -> Column:
    return F.greatest(F.max(F.unix_micros(time_col)), F.lit(at_least))
