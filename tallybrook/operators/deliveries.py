"""Topic delivery metrics: lateness, backlog, redeliveries and message loss."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybrook.functions.times import (
    DAY,
    MINUTE,
    floor_div,
    to_micros,
    period_number,
    period_start,
)
from tallybrook.operators.groups import count_by_side
from tallybrook.operators.messages import with_number
from tallybrook.operators.windows import EXPECTED_NUMBERS

ALLOWANCE_SECONDS = (0, 10, 60, 600, 3600)
MINUTES_PER_DAY = DAY // MINUTE


def split_into_loads(
    messages: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split messages at ascending ``received_at`` cutoffs; ties go to the later batch."""
    batches = []
    for cutoff in cutoffs:
        batches.append(messages.filter(F.col("received_at") < cutoff))
        messages = messages.filter(F.col("received_at") >= cutoff)
    return [*batches, messages]


def with_lag(messages: DataFrame) -> DataFrame:
    """Add ``lag_ms``, the publish-to-receive latency in whole milliseconds (may be negative)."""
    lag_micros = F.unix_micros("received_at") - F.unix_micros("published_at")
    return messages.withColumn("lag_ms", floor_div(lag_micros, 1000))


def loss_by_allowed_lateness(
    messages: DataFrame, allowance_seconds: Sequence[int] = ALLOWANCE_SECONDS
) -> DataFrame:
    """Measure the late data dropped by one-minute publish-time windows per allowed lateness."""
    bucketed = messages.withColumn("minute", period_number("published_at", MINUTE))
    lateness = F.unix_micros("received_at") - (F.col("minute") + 1) * to_micros(MINUTE)
    allowances = {f"lost_{i}": seconds for i, seconds in enumerate(allowance_seconds)}
    window_counts = bucketed.groupBy("minute").agg(
        F.count("*").alias("n"),
        *(
            F.count_if(lateness >= s * 1_000_000).alias(name)
            for name, s in allowances.items()
        ),
    )
    loss_metrics = [
        F.struct(
            F.lit(seconds).alias("allowance_seconds"),
            F.zeroifnull(F.sum(name)).alias("n_lost"),
            F.count_if(F.col(name) > 0).alias("n_windows"),
            (F.sum(name) / F.sum("n")).alias("lost_share"),
        )
        for name, seconds in allowances.items()
    ]
    return window_counts.agg(F.array(*loss_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def backlog_by_minute(messages: DataFrame) -> DataFrame:
    """Count the messages published but not yet received at each minute boundary.

    Uses a sweep line: each wait interval emits a start and a stop event, and a running sum gives
    the backlog in between, so long intervals cost no more than short ones. Each day is processed
    independently.
    """
    start_event = F.struct(
        F.col("start").alias("minute"),
        F.lit(1).alias("change"),
        F.lit(None).alias("ended"),
    )
    stop_event = F.struct(
        F.col("stop").alias("minute"),
        F.lit(-1).alias("change"),
        F.col("since").alias("ended"),
    )
    deltas = (
        _wait_intervals_by_day(messages)
        .select("day", F.inline(F.array(start_event, stop_event)))
        .groupBy("day", "minute")
        .agg(F.sum("change").alias("change"), F.min("ended").alias("ended"))
    )
    # Scan each day in reverse to find the oldest pending message. Among intervals that end
    # later, the earliest-published one is already open whenever any of them is.
    reverse_window = Window.partitionBy("day").orderBy(F.desc("minute"))
    later_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    backlog_intervals = deltas.select(
        "minute",
        F.lag("minute").over(reverse_window).alias("next_change"),
        (-F.sum("change").over(later_window)).alias("n_waiting"),
        F.min("ended").over(later_window).alias("oldest_published_at"),
    )
    return (
        backlog_intervals.filter(F.col("n_waiting") > 0)
        .withColumn("minute", F.explode(F.sequence("minute", F.col("next_change") - 1)))
        .select(
            period_start(F.col("minute"), MINUTE).alias("checked_at"),
            "n_waiting",
            "oldest_published_at",
        )
    )


def _wait_intervals_by_day(messages: DataFrame) -> DataFrame:
    """Return each message's wait interval ``[start, stop)`` in minutes, split at midnight."""
    first_deliveries = messages.groupBy("message_id").agg(
        F.min_by("published_at", "received_at").alias("since"),
        F.min("received_at").alias("until"),
    )
    start, stop = (
        -floor_div(-F.unix_micros(name), to_micros(MINUTE))
        for name in ("since", "until")
    )
    intervals = first_deliveries.select(
        "since", start.alias("start"), stop.alias("stop")
    )
    days = F.sequence(
        floor_div(F.col("start"), MINUTES_PER_DAY),
        floor_div(F.col("stop") - 1, MINUTES_PER_DAY),
    )
    day_start = F.col("day") * MINUTES_PER_DAY
    return (
        intervals.filter("start < stop")
        .withColumn("day", F.explode(days))
        .withColumn("start", F.greatest("start", day_start))
        .withColumn("stop", F.least("stop", day_start + MINUTES_PER_DAY))
    )


def audit_publishers(
    messages: DataFrame, expected: range = EXPECTED_NUMBERS
) -> DataFrame:
    """Compute delivery and payload quality metrics per publisher.

    Counts deliveries, distinct messages, invalid payloads, out-of-range numbers and distinct
    numbers. Spark shuffles distinct counts by publisher and value, which mitigates skew from a
    high-volume publisher.
    """
    number = F.col("number")
    return (
        with_number(messages)
        .groupBy("publisher_id")
        .agg(
            F.count("*").alias("n_deliveries"),
            F.count_distinct("message_id").alias("n_messages"),
            F.count_if(number.isNull()).alias("n_invalid"),
            F.count_if(~number.between(expected[0], expected[-1])).alias(
                "n_out_of_range"
            ),
            F.count_distinct(number).alias("distinct_numbers"),
        )
    )


def reconcile(receipts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find and classify message IDs that do not have exactly one receipt and one delivery."""
    counts = count_by_side(
        {
            "n_receipts": receipts.select("message_id").filter(
                "message_id IS NOT NULL"
            ),
            "n_deliveries": deliveries.select("message_id"),
        }
    )
    n_receipts = F.col("n_receipts")
    n_deliveries = F.col("n_deliveries")
    finding = (
        F.when(n_deliveries == 0, "lost")
        .when(n_receipts == 0, "no_receipt")
        .when(n_deliveries > 1, "redelivered")
        .when(n_receipts > 1, "several_receipts")
    )
    return counts.withColumn("finding", finding).filter(F.col("finding").isNotNull())


def failures_by_publisher(receipts: DataFrame) -> DataFrame:
    """Summarize publish failures per publisher: count, rate, latest time and most common cause."""
    is_failed = F.col("message_id").isNull()
    failed_at = F.when(is_failed, F.col("sent_at"))
    cause = F.when(is_failed, F.col("error_text"))
    cause_counts = receipts.groupBy("publisher_id", cause.alias("cause")).agg(
        F.count("*").alias("attempts"),
        F.count_if(is_failed).alias("failures"),
        F.max(failed_at).alias("failed_at"),
    )
    cause_sort_key = F.when(
        F.col("cause").isNotNull(), F.struct(-F.col("failures"), "cause")
    )
    return cause_counts.groupBy("publisher_id").agg(
        F.sum("attempts").alias("n_attempts"),
        F.sum("failures").alias("n_failed"),
        (F.sum("failures") / F.sum("attempts")).alias("failed_share"),
        F.max("failed_at").alias("last_failed_at"),
        F.min(cause_sort_key)["cause"].alias("main_cause"),
    )
