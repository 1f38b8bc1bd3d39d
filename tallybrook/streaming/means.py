"""Streaming jobs that compute windowed means of a topic's numbers."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybrook.functions.times import EPOCH, MINUTE, period_number
from tallybrook.jobs.minute_means import open_minute_table
from tallybrook.operators.messages import valid_numbers, with_number
from tallybrook.operators.windows import time_window, window_means, with_window_bounds
from tallybrook.session import cached
from tallybrook.sources.schemas import parse_schema
from tallybrook.sources.tables import Table
from tallybrook.sources.topics import Topic
from tallybrook.sources.versioned import VersionedTable
from tallybrook.streaming.clocks import (
    NO_LATENESS,
    DrainClock,
    with_processing_time_watermark,
)
from tallybrook.streaming.runner import (
    BatchId,
    Stage,
    StateSize,
    StreamJob,
    make_append_writer,
    stop_all,
)

# Output schema of the per-minute job: a required mean and no timestamp column.
MEAN_DECLARATION = (
    '{"fields": [{"name": "mean", "type": "FLOAT64", "mode": "REQUIRED"}]}'
)
# Partial aggregate per batch and minute; ``received_at`` is the max timestamp of its rows.
_SUBTOTAL_SCHEMA = "received_at TIMESTAMP, n BIGINT, total DOUBLE"


def minute_mean_job(
    topic: Topic,
    table: Table,
    quarantine: Table,
    checkpoint: str,
    lateness: timedelta = NO_LATENESS,
) -> StreamJob:
    """Append the mean of each one-minute ``received_at`` window to a table once it closes.

    A window closes when a message arrives that was received ``lateness`` after its end, or when
    the job is drained. Messages with invalid payloads go to ``quarantine``.

    The first stage reads and decodes each message once and emits a subtotal per batch and minute.
    The second merges the subtotals only after the first has consumed the backlog, so batch size
    does not affect the result.
    """
    decode_stage, subtotals = _build_decode_stage(topic, quarantine, checkpoint)
    clock = DrainClock(checkpoint, [(subtotals, "received_at")], MINUTE, lateness)
    means = _means_from_subtotals(
        clock.watermark(subtotals.stream()), time_window("received_at")
    )
    writer = make_append_writer(table.appender(parse_schema(MEAN_DECLARATION)))
    job = StreamJob(
        checkpoint, [Stage("minutes", means, writer, StateSize.PER_WINDOW)], clock
    )
    return job.fed_by(decode_stage, topic)


def _build_decode_stage(
    topic: Topic, quarantine: Table, checkpoint: str
) -> tuple[Stage, Topic]:
    """Return a stage that quarantines invalid messages and subtotals the rest, and its output topic."""
    messages = topic.stream()
    subtotals = Topic(topic.spark, f"{checkpoint}/subtotals", _SUBTOTAL_SCHEMA).create()
    quarantine_sink = quarantine.appender(messages.schema)

    def route_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(_aggregate_subtotals_and_rejects(batch_df)) as aggregates:
            subtotals.append(
                aggregates.filter("refused IS NULL").drop("refused"), str(batch_id)
            )
            rejected_df = aggregates.filter("refused IS NOT NULL").selectExpr(
                "*", "explode(sequence(1, n))"
            )
            quarantine_sink.append(rejected_df.select("refused.*"), str(batch_id))

    return Stage("decoding", messages, route_batch), subtotals


def _means_from_subtotals(subtotals: DataFrame, window: Column) -> DataFrame:
    return (
        subtotals.groupBy(window)
        .agg((F.sum("total") / F.sum("n")).alias("mean"))
        .select("mean")
    )


def _aggregate_subtotals_and_rejects(messages: DataFrame) -> DataFrame:
    """Return per-minute subtotals, plus each rejected message (``refused``) with its count ``n``."""
    rejected_message = F.when(
        F.col("number").isNull(), F.struct(*messages.columns)
    ).alias("refused")
    # Salt rejected messages by partition ID so no single task has to explode all duplicates.
    salt = F.when(F.col("number").isNull(), F.spark_partition_id()).alias("task")
    return (
        with_number(messages)
        .groupBy(
            period_number("received_at", MINUTE).alias("minute"), rejected_message, salt
        )
        .agg(
            F.max("received_at").alias("received_at"),
            F.count("*").alias("n"),
            F.sum(F.col("number").cast("double")).alias("total"),
        )
        .drop("minute", "task")
    )


def live_mean_job(
    topic: Topic,
    table: Table,
    quarantine: Table,
    checkpoint: str,
    length: timedelta = MINUTE,
) -> StreamJob:
    """Like :func:`minute_mean_job`, but with processing-time windows.

    Each mean is appended when its window ends, even if the topic is idle. Run it with ``start``
    and a trigger interval well below ``length``: all rows in a batch share one timestamp, which
    is assigned after decoding.
    """
    decode_stage, subtotals = _build_decode_stage(topic, quarantine, checkpoint)
    means = _means_from_subtotals(
        with_processing_time_watermark(subtotals.stream()),
        time_window("processed_at", length),
    )
    writer = make_append_writer(table.appender(parse_schema(MEAN_DECLARATION)))
    stage = Stage("means", means, writer, StateSize.PER_WINDOW)
    return StreamJob(
        checkpoint, [stage], upstream=StreamJob(checkpoint, [decode_stage])
    )


def stop_after_open_window(
    queries: Sequence[StreamingQuery], length: timedelta = MINUTE
) -> None:
    """Stop a running :func:`live_mean_job` once its output covers all data received so far."""
    decode_query, mean_query = queries
    try:
        decode_query.processAllAvailable()
        stop_requested_at, window_end = datetime.now(UTC), None
        while not mean_query.awaitTermination(0.2):
            progress = mean_query.lastProgress
            if not progress or "watermark" not in progress.eventTime:
                continue
            # The first batch to start after the stop request consumes all pending input.
            started_at = datetime.fromisoformat(progress.timestamp)
            if window_end is None and started_at >= stop_requested_at:
                window_end = started_at + length - (started_at - EPOCH) % length
            if (
                window_end
                and datetime.fromisoformat(progress.eventTime["watermark"])
                >= window_end
            ):
                break
    finally:
        stop_all(queries)


def closed_window_job(
    topic: Topic,
    table: Table,
    checkpoint: str,
    aggregate: Callable[[DataFrame], DataFrame],
    *,
    prepare: Callable[[DataFrame], DataFrame] | None = valid_numbers,
    time: str = "received_at",
    horizon: timedelta = MINUTE,
    lateness: timedelta = NO_LATENESS,
    state: StateSize = StateSize.PER_WINDOW,
) -> StreamJob:
    """Append a windowed aggregation of a topic to a table, emitting each window once it closes.

    Only rows retained by ``prepare`` advance the watermark. Rows for a closed window are
    dropped, and its state is evicted. ``horizon`` is the maximum window duration.
    """
    clock = DrainClock(checkpoint, [(topic, time)], horizon, lateness)
    df = prepare(topic.stream()) if prepare else topic.stream()
    aggregates = aggregate(clock.watermark(df))
    stage = Stage(
        "windows",
        aggregates,
        make_append_writer(table.appender(aggregates.schema)),
        state,
    )
    return StreamJob(checkpoint, [stage], clock)


def window_mean_job(
    topic: Topic,
    table: Table,
    checkpoint: str,
    *,
    time: str = "received_at",
    length: timedelta = MINUTE,
    every: timedelta | None = None,
    lateness: timedelta = NO_LATENESS,
    since: datetime | None = None,
    columns: Sequence[Column | str] = ("window_start", "window_end", "n", "mean"),
) -> StreamJob:
    """Append means over tumbling windows, or sliding windows if ``every`` sets a slide interval.

    ``since`` skips data already processed by a batch job. ``columns`` projects the output to the
    table's schema and may add literals such as the writer name.
    """

    def prepare(messages: DataFrame) -> DataFrame:
        return valid_numbers(
            messages if since is None else messages.filter(F.col(time) >= since)
        )

    def aggregate(numbers: DataFrame) -> DataFrame:
        return window_means(numbers, time, length, every).select(*columns)

    return closed_window_job(
        topic,
        table,
        checkpoint,
        aggregate,
        prepare=prepare,
        time=time,
        horizon=length,
        lateness=lateness,
    )


def backlog_job(topic: Topic, table: Table, checkpoint: str) -> StreamJob:
    """Process an unordered backlog using the topic's batch limit and append per-minute means.

    Progress is checkpointed after every batch, and nothing is appended until the backlog is empty.
    Rows are ``(window_start, n, mean, steps_done)``; ``steps_done`` counts the preceding batches.
    """
    columns = ["window_start", "n", "mean", F.lit(0).alias("steps_done")]
    job = window_mean_job(topic, table, checkpoint, columns=columns)
    (stage,) = job.stages

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        stage.write(batch_df.withColumn("steps_done", F.lit(batch_id.number)), batch_id)

    return replace(job, stages=[replace(stage, write=write_batch)])


def read_open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the windows that a :func:`window_mean_job` has not yet emitted from its state store."""
    state = spark.read.format("statestore").load(f"{checkpoint}/windows")
    return with_window_bounds(state.select("key.window"))


def corrected_mean_job(
    topic: Topic, table: VersionedTable, checkpoint: str
) -> StreamJob:
    """Upsert one mean per minute of ``published_at``, accepting arbitrarily late messages.

    There is no watermark, so the state retains a sum and count for every minute seen.
    The job writes full aggregates rather than deltas, so replaying a batch is idempotent.
    """
    open_minute_table(table)
    means = window_means(valid_numbers(topic.stream()), "published_at")

    def upsert_batch(batch_df: DataFrame, _) -> None:
        table.upsert(batch_df, ["window_start"])

    return StreamJob(
        checkpoint,
        [Stage("means", means, upsert_batch, StateSize.PER_WINDOW, "update")],
    )
