"""Time-window aggregations. Windows are UTC-aligned and end-exclusive."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybrook.functions.arrays import zip_with_next
from tallybrook.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_div,
    format_interval,
    period_number,
    period_start,
    truncate,
)
from tallybrook.operators.groups import mean_per_key

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}
# Publishers sample integers uniformly from 0 to 99.
EXPECTED_NUMBERS = range(100)
# With one-minute windows, this threshold gives about one false positive every eleven days.
MAX_Z_SCORE = 4.0


def time_window(
    time_col: str, length: timedelta = MINUTE, every: timedelta | None = None
) -> Column:
    """Build a tumbling window, or a sliding window if the slide interval ``every`` is set."""
    return F.window(time_col, format_interval(length), format_interval(every or length))


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end`` columns."""
    start = F.col("window.start")
    end = F.col("window.end")
    return df.select(start.alias("window_start"), end.alias("window_end"), "*").drop(
        "window"
    )


def window_means(
    df: DataFrame,
    time_col: str,
    length: timedelta = MINUTE,
    every: timedelta | None = None,
) -> DataFrame:
    """Return ``(window_start, window_end, n, mean)`` for each window containing a ``number``.

    Supports batch and streaming input. Partial aggregation means each task shuffles only a sum
    and a count per window, even for high-volume windows.
    """
    return with_window_bounds(
        mean_per_key(df, [time_window(time_col, length, every)], "number")
    )


def find_outlier_means(
    means_df: DataFrame,
    max_z_score: float = MAX_Z_SCORE,
    expected_range: range = EXPECTED_NUMBERS,
) -> DataFrame:
    """Return means more than ``max_z_score`` standard errors from the expected uniform mean."""
    expected_mean = (expected_range[0] + expected_range[-1]) / 2
    variance = (len(expected_range) ** 2 - 1) / 12
    z_score = (F.col("mean") - expected_mean) / F.sqrt(
        F.try_divide(F.lit(variance), "n")
    )
    return means_df.withColumn("z_score", z_score).filter(
        F.abs("z_score") > max_z_score
    )


def roll_up_means(df: DataFrame, time_col: str) -> DataFrame:
    """Compute means per minute, hour and day by rolling up per-minute sums and counts."""
    # Sum as doubles, as ``avg`` does: billions of large values would overflow a 64-bit integer.
    minute_totals_df = df.groupBy(truncate(time_col, MINUTE).alias("minute")).agg(
        F.count("*").alias("n"), F.sum(F.col("number").cast("double")).alias("total")
    )
    period_structs = [
        F.struct(
            F.lit(grain).alias("grain"),
            truncate("minute", length).alias("period_start"),
        )
        for grain, length in GRAINS.items()
    ]
    return (
        minute_totals_df.select(F.inline(F.array(*period_structs)), "n", "total")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_minutes"),
            (F.sum("total") / F.sum("n")).alias("mean"),
        )
    )


def find_time_gaps(df: DataFrame, time_col: str) -> DataFrame:
    """Find ranges of whole minutes with no rows between the earliest and latest timestamps.

    Intraday gaps are computed per day. Only each day's first and last minute go through the
    unpartitioned window that detects gaps spanning midnight.
    """
    daily_minutes_df = (
        df.select(period_number(time_col, MINUTE).alias("minute"))
        .groupBy(floor_div(F.col("minute"), DAY // MINUTE).alias("day"))
        .agg(F.sort_array(F.collect_set("minute")).alias("minutes"))
    )
    intraday_df = daily_minutes_df.select(
        F.inline(zip_with_next("minutes")).alias("before", "after")
    )
    day_bounds_df = daily_minutes_df.selectExpr(
        "day", "array_min(minutes) AS first", "array_max(minutes) AS last"
    )
    cross_day_df = day_bounds_df.select(
        F.col("last").alias("before"),
        F.lead("first").over(Window.orderBy("day")).alias("after"),
    )
    n_minutes = F.col("after") - F.col("before") - 1
    return (
        intraday_df.unionByName(cross_day_df)
        .filter(n_minutes > 0)
        .select(
            period_start(F.col("before") + 1, MINUTE).alias("gap_start"),
            period_start(F.col("after"), MINUTE).alias("gap_end"),
            n_minutes.alias("n_minutes"),
        )
    )
