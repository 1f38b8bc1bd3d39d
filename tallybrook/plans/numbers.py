"""Batch queries over the numeric payloads in ``number_messages``."""

from pyspark.sql import DataFrame, SparkSession

from tallybrook.functions.times import MINUTE, truncate
from tallybrook.jobs.minute_means import backfill_minute_means
from tallybrook.operators import distributions, windows
from tallybrook.operators.groups import mean_per_key
from tallybrook.operators.messages import valid_numbers, with_number
from tallybrook.plans.shared_sql import DECODED, DELIVERIES, MINUTE_MEANS, NUMBERS
from tallybrook.plans.workspace import Workspace
from tallybrook.sources.dataset import read_table


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "number_messages")


def _read_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_numbers(_read_messages(spark, data_dir))


def _read_numbers_with_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_numbers(spark, data_dir).withColumn(
        "window_start", truncate("received_at", MINUTE)
    )


DECODED_MESSAGES_SQL = f"""
    SELECT message_id, received_at, number IS NOT NULL AS is_valid, number FROM {DECODED}
"""


def proto_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivery's protobuf payload into ``number`` and an ``is_valid`` flag."""
    return with_number(_read_messages(spark, data_dir)).selectExpr(
        "message_id", "received_at", "number IS NOT NULL AS is_valid", "number"
    )


VALID_NUMBERS_SQL = f"SELECT message_id, number FROM {NUMBERS}"


def extract_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ``number`` from each delivery with a valid payload."""
    return _read_numbers(spark, data_dir).select("message_id", "number")


OVERALL_MEAN_SQL = (
    f"SELECT count(*) AS n, avg(number) AS mean FROM {NUMBERS} HAVING n > 0"
)


def mean_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global mean, or an empty DataFrame if there are no valid numbers."""
    return mean_per_key(_read_numbers(spark, data_dir), [], "number")


DELIVERY_WINDOWS_SQL = f"""
    SELECT date_trunc('minute', received_at) AS window_start,
           window_start + INTERVAL 1 MINUTE AS window_end, message_id, received_at
    FROM {DELIVERIES}
"""


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each delivery to a one-minute tumbling window."""
    window = windows.time_window("received_at")
    windowed_df = _read_messages(spark, data_dir).select(
        window, "message_id", "received_at"
    )
    return windows.with_window_bounds(windowed_df)


MEANS_ONLY_SQL = f"SELECT mean FROM {MINUTE_MEANS}"


def project_mean_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute means in batch, selecting only ``mean`` to match the streaming output."""
    return windows.window_means(_read_numbers(spark, data_dir), "received_at").select(
        "mean"
    )


MEANS_WITH_BOUNDS_SQL = f"""
    SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, n, mean FROM {MINUTE_MEANS}
"""


def minute_mean_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table of per-minute means with window bounds and return its contents."""
    table = Workspace(spark, "minute_mean_backfill").versioned_table("means")
    backfill_minute_means(_read_messages(spark, data_dir), table)
    return table.read()


ROLLED_UP_MEANS_SQL = f"""
    SELECT grain, date_trunc(grain, received_at) AS period_start, count(*) AS n,
           count(DISTINCT window_start) AS n_minutes, avg(number) AS mean
    FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM {NUMBERS}) GROUP BY ALL
"""


def mean_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means per minute, hour and day, weighting each minute by its row count."""
    return windows.roll_up_means(_read_numbers(spark, data_dir), "received_at")


TIME_GAPS_SQL = f"""
    SELECT window_start + INTERVAL 1 MINUTE AS gap_start,
           lead(window_start) OVER (ORDER BY window_start) AS gap_end,
           date_diff('minute', gap_start, gap_end) AS n_minutes
    FROM {MINUTE_MEANS} QUALIFY n_minutes > 0
"""


def silent_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the per-minute means where no valid messages were received."""
    return windows.find_time_gaps(_read_numbers(spark, data_dir), "received_at")


MINUTE_SPREAD_SQL = f"""
    SELECT window_start, count(*) AS n, min(number) AS min_number, max(number) AS max_number,
           median(number::DOUBLE) AS median_number, stddev_pop(number) AS std_dev
    FROM {NUMBERS} GROUP BY ALL
"""


def minute_number_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, exact median and standard deviation per minute."""
    return distributions.describe_spread(
        _read_numbers_with_minute(spark, data_dir), "window_start"
    )


CLIPPED_MEANS_SQL = f"""
    WITH RECURSIVE passes(window_start, number, pass) AS (
        SELECT window_start, number::HUGEINT, 0 FROM {NUMBERS}
        UNION ALL
        SELECT window_start, number, pass + 1
        FROM (SELECT *, (n * number - total) * (n * number - total)
                        > 9 * (n * squares - total * total) AS is_outlier
              FROM (SELECT *, count(*) OVER kept AS n, sum(number) OVER kept AS total,
                           sum(number * number) OVER kept AS squares
                    FROM passes WINDOW kept AS (PARTITION BY window_start)))
        QUALIFY bool_or(is_outlier) OVER (PARTITION BY window_start) AND NOT is_outlier)
    SELECT window_start, max(n) AS n, min(n) AS n_kept, arg_max(mean, pass) AS clipped_mean,
           max(pass) AS n_rounds
    FROM (SELECT window_start, pass, count(*) AS n, avg(number) AS mean FROM passes GROUP BY ALL)
    GROUP BY ALL
"""


def minute_clipped_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute means after removing outliers with iterative sigma clipping."""
    return distributions.clipped_means(
        _read_numbers_with_minute(spark, data_dir), "window_start"
    )
