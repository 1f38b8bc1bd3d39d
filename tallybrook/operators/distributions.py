"""Exact medians, standard deviations and sigma-clipped means of integers per group.

All statistics are computed from a histogram, which reduces even a skewed group to one row per
distinct value. Sums use exact integer arithmetic: a value exactly three standard deviations
from the mean must be kept, and floating-point error would make such boundary cases arbitrary.
Keys and numbers must be non-null.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybrook.functions.integers import EXACT_INTEGER_TYPE
from tallybrook.operators.groups import BROADCAST_GROUPS
from tallybrook.session import materialize

# Groups with more distinct values than this use distributed clipping instead of a single task.
VALUES_PER_TASK = 100_000

ClipBoundsFn = Callable[[int, int, int], tuple[int, int]]


def _histogram(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key, "number").agg(F.count("*").alias("weight"))


def _moments() -> list[Column]:
    weighted = F.col("weight").cast(EXACT_INTEGER_TYPE) * F.col("number")
    return [
        F.sum("weight").alias("n"),
        F.sum(weighted).alias("total"),
        F.sum(weighted * F.col("number")).alias("squares"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    ]


def describe_spread(df: DataFrame, key: str) -> DataFrame:
    """Compute per-group count, range, exact median and population standard deviation of ``number``.

    The median is located in two stages, first by its upper 16 bits and then by the remaining
    bits, so no task sorts more than 65,536 rows of one group.
    """
    value_window = Window.partitionBy(key, "block").orderBy("number")
    histogram = materialize(_histogram(df, key))
    histogram = histogram.withColumn("block", F.shiftright("number", 16))
    median_candidates = histogram.join(
        _median_blocks(histogram, key), [key, "block"]
    ).withColumn("rank", F.col("rows_before") + F.sum("weight").over(value_window))

    def get_value_at_rank(rank_col: str) -> Column:
        return F.min(F.when(F.col("rank") >= F.col(rank_col), F.col("number"))).cast(
            "long"
        )

    summary_cols = [key, "n", "min_number", "max_number"]
    return (
        median_candidates.groupBy(*summary_cols, "std_dev")
        .agg(
            (
                (get_value_at_rank("low_rank") + get_value_at_rank("high_rank")) / 2
            ).alias("median_number")
        )
        .select(*summary_cols, "median_number", "std_dev")
    )


def _median_blocks(histogram: DataFrame, key: str) -> DataFrame:
    """Return the one or two blocks containing each group's median ranks, with group statistics."""
    running_window = Window.partitionBy(key).orderBy("block")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = (
        histogram.groupBy(key, "block")
        .agg(*_moments())
        .select(
            key,
            "block",
            F.col("n").alias("block_size"),
            (F.sum("n").over(running_window) - F.col("n")).alias("rows_before"),
            *(
                F.sum(name).over(group_window).alias(name)
                for name in ("n", "total", "squares")
            ),
            F.min("min_number").over(group_window).alias("min_number"),
            F.max("max_number").over(group_window).alias("max_number"),
        )
    )
    return blocks.withColumns(
        {
            "low_rank": F.expr("(n + 1) div 2"),
            "high_rank": F.expr("n div 2 + 1"),
            "std_dev": _std_dev(F.col("n"), F.col("total"), F.col("squares")),
        }
    ).filter("rows_before < high_rank AND rows_before + block_size >= low_rank")


def _std_dev(n: Column, total: Column, sum_squares: Column) -> Column:
    """Compute population standard deviation, centred on the rounded mean to avoid cancellation."""
    centre = F.rint(total.cast("double") / n).cast(EXACT_INTEGER_TYPE)
    centred_sum = total - centre * n
    centred_squares = sum_squares - centre * (total + centred_sum)
    return F.sqrt(
        centred_squares.cast("double") / n - F.pow(centred_sum.cast("double") / n, 2)
    )


def clipped_means(
    df: DataFrame, key: str, n_sigma: int = 3, values_per_task: int = VALUES_PER_TASK
) -> DataFrame:
    """Compute each group's mean after iterative sigma clipping has converged.

    Each iteration removes every ``number`` strictly more than ``n_sigma`` population standard
    deviations from the mean of the remaining values. Returns ``n``, ``n_kept``, ``clipped_mean``
    and ``n_rounds``, the number of iterations that removed at least one value.
    """
    if n_sigma < 1:
        raise ValueError("clipping closer than one deviation could remove every number")

    # Defined locally so that it is serialized to the executors with the UDFs that call it.
    def get_bounds(n: int, total: int, sum_squares: int) -> tuple[int, int]:
        scaled_margin = math.isqrt(n_sigma**2 * (n * sum_squares - total**2))
        return -((scaled_margin - total) // n), (total + scaled_margin) // n

    histogram = materialize(_histogram(df, key))
    large_groups = (
        histogram.groupBy(key)
        .count()
        .filter(F.col("count") > values_per_task)
        .select(key)
    )
    if large_groups.isEmpty():
        return _clip_locally(histogram, key, get_bounds)
    large_groups = materialize(large_groups)
    return _clip_locally(
        histogram.join(large_groups, key, "left_anti"), key, get_bounds
    ).unionByName(
        _clip_distributed(
            histogram.join(large_groups, key, "left_semi"), key, get_bounds
        )
    )


def _clip_locally(
    histogram: DataFrame, key: str, get_bounds: ClipBoundsFn
) -> DataFrame:
    """Clip each small histogram to convergence in a single UDF call.

    The retained values are always a contiguous slice of the sorted histogram.
    """

    @F.udf(
        returnType="n BIGINT, n_kept BIGINT, clipped_mean DOUBLE, n_rounds INT",
        useArrow=True,
    )
    def clip(values, weights):
        prefix_sums = [
            [0, *accumulate(int(w) * int(v) ** power for v, w in zip(values, weights))]
            for power in range(3)
        ]
        start, stop, n_rounds = 0, len(values), 0
        while True:
            n, total, sum_squares = (sums[stop] - sums[start] for sums in prefix_sums)
            low, high = get_bounds(n, total, sum_squares)
            indices = bisect_left(values, low, start, stop), bisect_right(
                values, high, start, stop
            )
            if indices == (start, stop):
                return prefix_sums[0][-1], n, total / n, n_rounds
            (start, stop), n_rounds = indices, n_rounds + 1

    bins = F.sort_array(F.collect_list(F.struct("number", "weight")))
    return (
        histogram.groupBy(key)
        .agg(bins.alias("bins"))
        .select(key, clip("bins.number", "bins.weight").alias("clipped"))
        .select(key, "clipped.*")
    )


def _clip_distributed(
    histogram: DataFrame, key: str, get_bounds: ClipBoundsFn
) -> DataFrame:
    """Clip histograms of any size, using one distributed aggregation per iteration."""

    @F.udf(returnType="low BIGINT, high BIGINT", useArrow=True)
    def bounds_udf(n, total, sum_squares):
        return get_bounds(int(n), int(total), int(sum_squares))

    histogram = materialize(histogram)
    low, high = F.col("kept.low"), F.col("kept.high")
    inliers, rounds = histogram, []
    while True:
        moments = inliers.groupBy(key).agg(*_moments())
        rounds.append(
            materialize(moments.withColumn("kept", bounds_udf("n", "total", "squares")))
        )
        unconverged = rounds[-1].filter(
            (F.col("min_number") < low) | (F.col("max_number") > high)
        )
        if not (n_unconverged := unconverged.count()):
            break
        bounds = unconverged.select(
            key,
            F.greatest(low, "min_number").alias("low"),
            F.least(high, "max_number").alias("high"),
        )
        if n_unconverged <= BROADCAST_GROUPS:
            bounds = F.broadcast(bounds)
        inliers = histogram.join(bounds, key).filter("number BETWEEN low AND high")
    history = reduce(DataFrame.union, rounds)
    return history.groupBy(key).agg(
        F.max("n").alias("n"),
        F.min("n").alias("n_kept"),
        (F.min_by("total", "n").cast("double") / F.min("n")).alias("clipped_mean"),
        (F.count("*") - 1).cast("int").alias("n_rounds"),
    )
