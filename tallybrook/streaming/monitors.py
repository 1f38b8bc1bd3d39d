"""Monitoring jobs: outlier alerts, publisher stats, sessions, distinct counts and comparisons."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.functions.times import MINUTE, format_interval
from tallybrook.operators.messages import PROTO, TEXT, valid_numbers
from tallybrook.operators.windows import (
    MAX_Z_SCORE,
    time_window,
    find_outlier_means,
    window_means,
    with_window_bounds,
)
from tallybrook.sources.tables import Table
from tallybrook.sources.topics import Topic
from tallybrook.streaming.clocks import NO_LATENESS, WATERMARK_PRECISION, DrainClock
from tallybrook.streaming.means import closed_window_job
from tallybrook.streaming.runner import Stage, StateSize, StreamJob, make_append_writer

# 2^12 HyperLogLog registers give a standard error of 1.6 percent.
DISTINCT_PRECISION = 12


def alert_job(
    topic: Topic,
    table: Table,
    checkpoint: str,
    lateness: timedelta = NO_LATENESS,
    max_z: float = MAX_Z_SCORE,
) -> StreamJob:
    """Append an alert for each closed one-minute window whose mean is a z-score outlier."""

    def aggregate(numbers: DataFrame) -> DataFrame:
        return find_outlier_means(window_means(numbers, "received_at"), max_z).drop(
            "window_end"
        )

    return closed_window_job(topic, table, checkpoint, aggregate, lateness=lateness)


def publisher_mean_job(
    topic: Topic, table: Table, checkpoint: str, lateness: timedelta = NO_LATENESS
) -> StreamJob:
    """Append count, mean, min and max per publisher and minute; null publishers form one group."""

    def aggregate(numbers: DataFrame) -> DataFrame:
        statistics = numbers.groupBy("publisher_id", time_window("received_at")).agg(
            F.count("*").alias("n"),
            F.avg("number").alias("mean"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
        return with_window_bounds(statistics).select(
            "publisher_id", "window_start", "n", "mean", "min_number", "max_number"
        )

    return closed_window_job(
        topic, table, checkpoint, aggregate, lateness=lateness, state=StateSize.PER_KEY
    )


def session_job(
    topic: Topic,
    table: Table,
    checkpoint: str,
    lateness: timedelta = NO_LATENESS,
    gap: timedelta = MINUTE,
) -> StreamJob:
    """Append sessions per non-null publisher; inactivity longer than ``gap`` ends a session."""

    def prepare(messages: DataFrame) -> DataFrame:
        return valid_numbers(messages.filter(F.col("publisher_id").isNotNull()))

    def aggregate(numbers: DataFrame) -> DataFrame:
        session_window = F.session_window("received_at", format_interval(gap))
        sessions = numbers.groupBy("publisher_id", session_window).agg(
            F.min("received_at").alias("session_start"),
            F.max("received_at").alias("session_end"),
            F.count("*").alias("n"),
            F.avg("number").alias("mean"),
        )
        return sessions.drop("session_window")

    # A message exactly one gap after the previous one still belongs to the session, so the
    # watermark must be strictly past that boundary.
    return closed_window_job(
        topic,
        table,
        checkpoint,
        aggregate,
        prepare=prepare,
        horizon=gap,
        lateness=lateness + WATERMARK_PRECISION,
        state=StateSize.PER_KEY,
    )


def distinct_estimate_job(
    topic: Topic, table: Table, checkpoint: str, lateness: timedelta = NO_LATENESS
) -> StreamJob:
    """Append per-minute delivery counts and approximate distinct message and publisher counts."""

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, DISTINCT_PRECISION))

    def aggregate(messages: DataFrame) -> DataFrame:
        estimates = messages.groupBy(time_window("received_at")).agg(
            F.count("*").alias("n_deliveries"),
            estimate_distinct("message_id").alias("messages_estimate"),
            estimate_distinct("publisher_id").alias("publishers_estimate"),
        )
        return with_window_bounds(estimates).drop("window_end")

    return closed_window_job(
        topic, table, checkpoint, aggregate, prepare=None, lateness=lateness
    )


def comparison_job(
    proto_topic: Topic,
    text_topic: Topic,
    table: Table,
    checkpoint: str,
    lateness: timedelta = NO_LATENESS,
) -> StreamJob:
    """Append both topics' per-minute count and mean once the window has closed in both.

    Each topic has its own watermark, and Spark uses the minimum. Windows in which one topic was
    idle are therefore emitted when it resumes or the job is drained. A single aggregation over
    the union replaces a full outer join and needs only one state row per minute.
    """
    inputs = [(proto_topic, "received_at"), (text_topic, "received_at")]
    clock = DrainClock(checkpoint, inputs, MINUTE, lateness)

    def read_numbers(topic: Topic, encoding: str) -> DataFrame:
        valid_df = valid_numbers(topic.stream(), encoding)
        return valid_df.select("received_at", F.col("number").alias(encoding))

    statistics = (
        clock.watermark(read_numbers(proto_topic, PROTO), 0)
        .unionByName(
            clock.watermark(read_numbers(text_topic, TEXT), 1), allowMissingColumns=True
        )
        .groupBy(time_window("received_at"))
        .agg(
            F.count(PROTO).alias("n_proto"),
            F.avg(PROTO).alias("mean_proto"),
            F.count(TEXT).alias("n_text"),
            F.avg(TEXT).alias("mean_text"),
        )
    )
    minute_stats = with_window_bounds(statistics).drop("window_end")
    stage = Stage(
        "minutes",
        minute_stats,
        make_append_writer(table.appender(minute_stats.schema)),
        StateSize.PER_WINDOW,
    )
    return StreamJob(checkpoint, [stage], clock)
