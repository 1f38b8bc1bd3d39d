"""Resample whole documents to target source weights using pivotal dependent rounding.

All documents in a source have the same fractional expected copy count. Rounding each independently
would miss the source's target by a random amount. The pivotal method (Deville and Tillé, 1998)
instead makes an unbiased random transfer of mass (expected words) between two documents, so that
one gets an integer copy count. The other, the residual, is paired with the next document.
Residuals are combined by tree reduction, which limits each group to a few dozen entries. Only the
final residual of each source is rounded independently, so the source misses its target by at most
half a document.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.llm.corpus import hash_bucket, text_or_empty, word_count
from tallybrook.operators.groups import with_running_total
from tallybrook.session import materialize, stored

FAN_IN = 64
_ROW_KEY = ["source", "doc_id", "text_hash"]


def compute_doc_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``(source, doc_id, text_hash, size)`` per row; null text counts as zero words."""
    return stored(_select_with_row_key(docs, word_count().alias("size")), "sizes")


def round_robin_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, cycling through ``weights`` in source order, nulls last."""
    sources = sizes.groupBy("source").count()
    ranked_sources = with_running_total(sources, [F.asc_nulls_last("source")], "count")
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    return ranked_sources.select(
        "source", F.lit(list(weights))[weight_index].alias("weight")
    )


def source_targets(
    sizes: DataFrame, weights: DataFrame, budget_fraction: float, max_epochs: float
) -> DataFrame:
    """Allocate ``budget_fraction`` of the total word count across sources by weight.

    Returns ``(source, n_docs, source_size, target)``. Each target is capped at ``max_epochs`` times
    the source size, and the excess is redistributed to the other sources. A null source is treated
    like any other. Sources without a weight get a target of 0.
    """
    sizes_and_weights = sizes.select("source", F.lit(1).alias("n"), "size").unionByName(
        weights.select("source", F.col("weight").cast("double")),
        allowMissingColumns=True,
    )
    sources = sizes_and_weights.groupBy("source").agg(
        F.count("n").alias("n_docs"),
        F.sum("size").alias("source_size"),
        F.zeroifnull(F.max("weight")).alias("weight"),
    )
    sources = materialize(sources.filter("n_docs > 0"))
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")

    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        capped_total = F.sum(F.when(is_capped, cap).otherwise(0))
        remaining_budget = F.sum("source_size") * budget_fraction - capped_total
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap)).drop(
                "weight"
            )
        scale = next_scale


def plan_copies(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, fan_in: int = FAN_IN
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to every row of ``sizes``.

    ``copies`` is ``target / source_size``, rounded up or down. Ids may be null or duplicated.
    Duplicate rows are indistinguishable, so they are rounded together as one long document. The
    result is deterministic for a given seed, regardless of row order or partitioning.
    """
    if fan_in < 2:
        raise ValueError("the tree needs a fan-in of 2 or more")
    hashed_sizes = sizes.withColumn("draw", F.xxhash64(*sizes.columns, F.lit(seed)))
    docs = hashed_sizes.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    sampling_rate = F.zeroifnull(F.try_divide("target", "source_size"))
    fraction = sampling_rate - F.floor(sampling_rate)
    is_empty = F.col("size") == 0
    # Empty documents have no mass to transfer, so round them with independent Bernoulli trials.
    extra_copy = (is_empty & (_hash_uniform(F.col("draw")) < fraction)).cast("int")
    entry = F.struct(
        *("draw", "size", "source_size", "target"),
        (F.floor(sampling_rate).cast("int") + extra_copy).alias("copies"),
        (fraction * F.col("size")).alias("mass"),
    )
    n_leaves = F.ceil(F.col("n_docs") / fan_in)
    pending = _join_null_safe(docs, targets, ["source"]).select(
        "source", hash_bucket(n_leaves, "draw").alias("node"), entry.alias("entry")
    )

    n_nodes = targets.agg(F.max(n_leaves)).first()[0] or 1
    finalized = []
    while True:
        nodes = stored(_reduce_entries(pending), "rounding")
        finalized.append(nodes.select("source", F.explode("settled").alias("entry")))
        parent = F.expr(f"node DIV {fan_in}").alias("node")
        pending = nodes.select("source", parent, F.col("residual").alias("entry"))
        if n_nodes == 1:
            break
        n_nodes = -(-n_nodes // fan_in)

    root_entry = _round_copies(F.col("entry"), F.expr("2 * entry.mass > entry.size"))
    rounded = reduce(
        DataFrame.union, finalized, pending.select("source", root_entry.alias("entry"))
    )
    copy_counts = rounded.select("source", "entry.*").drop("size", "mass")
    return _join_null_safe(hashed_sizes, copy_counts, ["source", "draw"]).drop("draw")


def replicate_docs(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row by its copy count from :func:`plan_copies`, preserving all columns."""
    copy_counts = (
        plan.filter("copies > 0").groupBy(_ROW_KEY).agg(F.max("copies").alias("copies"))
    )
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    joined = _join_null_safe(
        _select_with_row_key(docs, F.struct("*").alias("doc")), copy_counts, _ROW_KEY
    )
    return joined.select("doc", copy_index).select("doc.*")


def _select_with_row_key(docs: DataFrame, value: Column) -> DataFrame:
    """Select the composite row key and ``value``."""
    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    return docs.select("source", F.col("doc_id").cast("long"), text_hash, value)


def _reduce_entries(entries: DataFrame) -> DataFrame:
    """Reduce each node's entries to one ``residual`` and a ``settled`` array of rounded entries."""
    sorted_entries = F.sort_array(F.collect_list("entry")).alias("entries")
    initial_state = F.struct(
        F.get("entries", 0).alias("residual"),
        F.slice(F.array(F.get("entries", 0)), 1, 0).alias("settled"),
    )
    final_state = F.aggregate(
        F.slice("entries", 2, F.size("entries")), initial_state, _pivotal_sampling_step
    )
    nodes = entries.groupBy("source", "node").agg(sorted_entries)
    return nodes.select("source", "node", F.inline(F.array(final_state)))


def _pivotal_sampling_step(state: Column, other: Column) -> Column:
    """Transfer as much mass as possible between the current residual and ``other``.

    The receiver is chosen with a probability that preserves both entries' expected mass.
    """
    current = state["residual"]
    total_mass = current["mass"] + other["mass"]
    max_mass = F.least(total_mass, current["size"])
    min_mass = total_mass - F.least(total_mass, other["size"])
    current_receives = (
        min_mass + _hash_uniform(current["draw"], other["draw"]) * (max_mass - min_mass)
        < current["mass"]
    )

    def transfer(receiver: Column, donor: Column) -> Column:
        def build_state(residual: Column, mass: Column, finalized: Column) -> Column:
            return F.struct(
                residual.withField("mass", mass).alias("residual"),
                F.array_append(state["settled"], finalized).alias("settled"),
            )

        surplus = total_mass - receiver["size"]
        rounded_up = build_state(
            donor, surplus, _round_copies(receiver, receiver["size"] > 0)
        )
        return F.when(surplus >= 0, rounded_up).otherwise(
            build_state(receiver, total_mass, donor)
        )

    return F.when(current_receives, transfer(current, other)).otherwise(
        transfer(other, current)
    )


def _round_copies(entry: Column, round_up: Column) -> Column:
    return entry.withField("copies", entry["copies"] + round_up.cast("int"))


def _hash_uniform(*columns: Column) -> Column:
    """Hash the columns to a deterministic uniform value in [0, 1)."""
    return hash_bucket(2**53, F.lit("coin"), *columns) / float(2**53)


def _join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe inner join by wrapping the join keys in a struct."""
    key_struct = F.struct(*join_keys)
    joined = left.withColumn("key", key_struct).join(
        right.withColumn("key", key_struct).drop(*join_keys), "key"
    )
    return joined.drop("key")
