"""Skew-resistant aggregations, joins and rankings by key."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tallybrook.session import materialize

# Maximum number of groups to broadcast, at one row per group.
BROADCAST_GROUPS = 200_000
# Maximum size of a broadcast key set, and the per-key overhead on top of its string length.
BROADCAST_KEY_BYTES = 32 * 1024 * 1024
KEY_OVERHEAD_BYTES = 64
# Size, in 64-bit words, of the bitmap filter used for key sets too large to broadcast.
FILTER_WORDS = 2**20


def count_per_key(df: DataFrame, *key: str) -> DataFrame:
    """Compute the row count ``n`` per key."""
    return df.groupBy(*key).agg(F.count("*").alias("n"))


def mean_per_key(
    df: DataFrame, key: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Compute the count ``n`` and ``mean`` of non-null values per key.

    Keys with only null values are omitted. An empty ``key`` computes the global mean, and empty
    input returns no rows rather than a null mean.
    """
    means = df.groupBy(*key).agg(
        F.count(value_col).alias("n"), F.avg(value_col).alias("mean")
    )
    return means.filter(F.col("n") > 0)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order`` values (nulls sort lowest).

    Unlike a window function, this aggregation discards superseded rows before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key, *order)]
    latest = df.groupBy(*key).agg(F.max(F.struct(*order, *other_cols)).alias("winner"))
    return latest.select(*key, "winner.*").select(*df.columns)


def top_per_key(
    df: DataFrame, key: str, order: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based rank in ``rank_col``.

    Spark applies the limit in each task before the shuffle, as long as ``k`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no match in ``keys``, which should be materialized or cached.

    The size of ``keys`` is measured first. A small set is broadcast, so ``df`` is not shuffled.
    A large set uses a regular join, where adaptive query execution (AQE) handles skewed keys.
    """
    keys = F.broadcast(keys) if _is_broadcastable(keys) else keys
    return df.join(keys, keys.columns, "left_anti").select(df["*"])


def semi_join_keys(df: DataFrame, keys: DataFrame, n_keys: int = 0) -> DataFrame:
    """Return rows with a match in ``keys``, which should be materialized or cached.

    A small key set is broadcast, as in :func:`anti_join_keys`. For a large set, a fixed-size
    bitmap filter is broadcast instead, and only rows that pass it are shuffled for an exact join.
    Pass ``n_keys``, if known, to skip the size check when there are too many keys to broadcast.
    """
    key_cols = keys.columns
    if n_keys * KEY_OVERHEAD_BYTES <= BROADCAST_KEY_BYTES and _is_broadcastable(keys):
        return df.join(F.broadcast(keys), key_cols, "left_semi").select(df["*"])
    candidates = _join_bitmap(df, keys, "left_semi")
    return candidates.join(keys, key_cols, "left_semi").select(candidates["*"])


def split_anti_join(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the result of :func:`anti_join_keys` into a shuffle-free part and a remainder.

    The remainder is empty unless ``keys`` is too large to broadcast, in which case it holds the
    bitmap filter's false positives.
    """
    if _is_broadcastable(keys):
        return anti_join_keys(df, keys), df.limit(0)
    candidates = _join_bitmap(df, keys, "left_semi")
    return _join_bitmap(df, keys, "left_anti"), anti_join_keys(candidates, keys)


def _join_bitmap(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join against a hash bitmap of ``keys``; false-positive matches are possible."""
    cols = keys.columns
    bit_pos = F.pmod(
        F.xxhash64(*(F.col(name).cast("string") for name in cols)), 64 * FILTER_WORDS
    )
    word_index = F.shiftright(bit_pos, 6).alias("word")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_pos % 64).cast("int")
    )
    bitmap = F.broadcast(
        keys.groupBy(word_index).agg(F.bit_or(mask)).toDF("set_word", "set_bits")
    )
    probes = df.select(F.struct("*").alias("row"), word_index, mask.alias("bit"))
    is_set = F.expr("word = set_word AND bit & set_bits != 0")
    return probes.join(bitmap, is_set, how).select("row.*")


def _is_broadcastable(keys: DataFrame) -> bool:
    key_bytes = F.octet_length(F.concat_ws("", *keys.columns)) + KEY_OVERHEAD_BYTES
    return (keys.agg(F.sum(key_bytes)).first()[0] or 0) <= BROADCAST_KEY_BYTES


def with_group_size(
    df: DataFrame, key: str, size: str, broadcast_groups: int = BROADCAST_GROUPS
) -> DataFrame:
    """Add a column, named by ``size``, with the number of rows that share each row's key.

    Fewer than k groups can each hold more than 1/k of the rows, where k is ``broadcast_groups``.
    Their sizes are broadcast, so a large group is never shuffled into a single partition. The
    remaining groups are small and are counted with a window function.
    """
    row_count = Observation()
    df = materialize(df.observe(row_count, F.count("*").alias("n")))
    sizes = df.groupBy(F.col(key).alias("large_key")).agg(F.count("*").alias(size))
    hot_keys = F.broadcast(
        sizes.filter(F.col(size) > row_count.get["n"] / broadcast_groups)
    )
    # Derive large and small groups from the same join so that they reuse one broadcast.
    joined = df.join(hot_keys, F.col(key).eqNullSafe(F.col("large_key")), "left").drop(
        "large_key"
    )
    large_group_rows = joined.filter(F.col(size).isNotNull())
    small_group_rows = joined.filter(F.col(size).isNull()).withColumn(
        size, F.count("*").over(Window.partitionBy(key))
    )
    return large_group_rows.unionByName(small_group_rows)


def with_running_total(
    df: DataFrame, order: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add ``position``, ``running_total`` and ``grand_total`` over a total ordering of all rows.

    Rows are range-partitioned and numbered within each partition. Only one summary row per
    partition is shuffled to a single task to compute the partition offsets.
    """
    # Range boundaries are resampled on each evaluation, so materialize once for both passes.
    partitioned = df.repartitionByRange(*order).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    offset_window = Window.orderBy("range")
    global_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("range")
        .agg(F.count("*").alias("size"), F.sum(value_col).alias("total"))
        .select(
            "range",
            (F.sum("size").over(offset_window) - F.col("size")).alias("rows_before"),
            (F.sum("total").over(offset_window) - F.col("total")).alias("total_before"),
            F.sum("total").over(global_window).alias("grand_total"),
        )
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(F.broadcast(offsets), "range").select(
        *df.columns,
        (F.col("rows_before") + F.row_number().over(window)).alias("position"),
        (F.col("total_before") + F.sum(value_col).over(window)).alias("running_total"),
        "grand_total",
    )


def count_by_side(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Count each distinct row's occurrences in each of several DataFrames with the same schema.

    The count columns are named after the keys of ``sides``. A single aggregation replaces a full
    outer join of per-side counts.
    """
    columns = next(iter(sides.values())).columns
    tagged = [df.withColumn("side", F.lit(i)) for i, df in enumerate(sides.values())]
    counts = [
        F.count_if(F.col("side") == i).alias(name) for i, name in enumerate(sides)
    ]
    return reduce(DataFrame.unionByName, tagged).groupBy(*columns).agg(*counts)


def cogroup(key: str, sides: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return one row per key found on any side, with each side's values as a sorted array.

    ``sides`` maps each output column to a DataFrame and its value column. Nulls and duplicates
    are preserved, and a side with no rows for a key yields an empty array. Duplicates are shuffled
    as counts and only expanded at the end. If a key's array would not fit in one row, use
    :func:`count_by_side`, which returns the same information as separate rows.
    """
    tagged = [
        df.select(key, F.lit(name).alias("side"), F.col(value_col).alias(name))
        for name, (df, value_col) in sides.items()
    ]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    counts = unioned.groupBy(key, "side", *sides).agg(
        F.count("*").cast("int").alias("repeats")
    )

    def collect_values(name: str) -> Column:
        value_count = F.when(F.col("side") == name, F.struct(name, "repeats"))
        ordered = F.sort_array(F.collect_list(value_count))
        return F.flatten(
            F.transform(ordered, lambda r: F.array_repeat(r[name], r["repeats"]))
        )

    return counts.groupBy(key).agg(
        *(collect_values(name).alias(name) for name in sides)
    )
