"""Estimates from fixed-size sketches, for when shuffling every distinct value is too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybrook.operators.words import explode_words
from tallybrook.session import shuffle_width

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
VOCABULARY_PRECISION = 14
# A frequent-items sketch with m slots has an error of at most 3.5/m of the total count.
FREQUENT_ITEMS_ERROR = 3.5


def estimate_vocabulary_sizes(lines: DataFrame, by: str) -> DataFrame:
    """Count words and estimate distinct words per group, plus a grand total with a null key."""
    sketches = (
        explode_words(lines, keep=[by])
        .groupBy(by)
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("word", VOCABULARY_PRECISION).alias("words"),
        )
    )
    return sketches.rollup(by).agg(
        F.sum("n").alias("n_words"),
        F.hll_sketch_estimate(F.hll_union_agg("words")).alias("distinct_estimate"),
    )


def estimate_heavy_hitters(
    lines: DataFrame, inverse_threshold: int = 1000
) -> DataFrame:
    """Find words with a relative frequency of at least ``1/inverse_threshold`` in a single pass.

    The sketch never undercounts, so there are no false negatives. It overcounts by at most a
    quarter of the threshold, so words far below the threshold are never reported.
    """
    sketch_size = math.ceil(4 * FREQUENT_ITEMS_ERROR * inverse_threshold)
    # Merge in two stages so that no single task receives every partition's sketch.
    merge_bucket = F.spark_partition_id() % math.isqrt(
        shuffle_width(lines.sparkSession)
    )
    merged = (
        explode_words(lines)
        .groupBy(merge_bucket.alias("lane"))
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(word, {sketch_size})").alias("sketch"),
        )
        # Group by a constant so input with no words yields no row, not a sketch of unknown type.
        .groupBy(F.lit("all words"))
        .agg(
            F.sum("n").alias("total_words"),
            F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        )
    )
    candidates = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {2 * inverse_threshold})")
    )
    return merged.select(candidates.alias("word", "n_estimate"), "total_words").filter(
        F.col("n_estimate") * inverse_threshold >= F.col("total_words")
    )


def estimate_percentiles(
    df: DataFrame,
    by: str,
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Return one row per group and ``percentile``, with ``n`` and ``<value_col>_estimate``.

    Each estimate is an actual value from the group, with a rank error of at most ``1/accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = df.groupBy(by).agg(
        F.count(value_col).alias("n"),
        F.percentile_approx(value_col, fractions, accuracy).alias("found"),
    )
    output_col = f"{value_col}_estimate"
    pairs = F.inline(F.arrays_zip(F.lit(list(percentiles)), "found")).alias(
        "percentile", output_col
    )
    return summaries.select(by, "n", pairs).select(by, "percentile", "n", output_col)
