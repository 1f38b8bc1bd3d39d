"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku et al., 2007)."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.llm.corpus import WORD_PATTERN, hash_bucket, text_or_empty
from tallybrook.session import stored

BITS = 64
RADIUS = 3
# Longer terms are rarer and more informative, so terms are weighted by byte length up to this cap.
MAX_TERM_WEIGHT = 24
CHUNK_SIZE = 256
# Number of blocks per hash table key. The default radius gives 20 keys of about 32 bits each.
_KEY_BLOCKS = 3


def simhash(docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return ``keep_cols`` and a 64-bit ``fingerprint`` of ``text``, deduplicating repeated rows.

    The terms are lowercase word bigrams plus the last word. Each term adds its length-based weight
    to the bits set in its hash and subtracts it from the others. Unigrams would make all texts in
    a language look similar. Null texts and texts without words have the fingerprint 0.
    """
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0)
    next_word = F.get("words", F.col("place") + 1)
    n_bytes = F.octet_length("word") + F.zeroifnull(F.octet_length(next_word))
    terms = (
        docs.select(
            *keep_cols,
            F.xxhash64(text_or_empty()).alias("text_hash"),
            words.alias("words"),
        )
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .select(
            *keep_cols,
            "text_hash",
            F.xxhash64("word", next_word).alias("term"),
            F.least(F.zeroifnull(n_bytes), F.lit(MAX_TERM_WEIGHT)).alias("weight"),
        )
    )
    # Set a bit if the terms that have it set account for more than half of the total weight.
    bit_exprs = (
        f"IF(2 * sum((term >> {bit} & 1) * weight) > sum(weight), shiftleft(1L, {bit}), 0)"
        for bit in range(BITS)
    )
    fingerprint = reduce(Column.bitwiseOR, map(F.expr, bit_exprs)).alias("fingerprint")
    return terms.groupBy(*keep_cols, "text_hash").agg(fingerprint).drop("text_hash")


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def find_hamming_neighbours(
    fingerprints: DataFrame, radius: int = RADIUS, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Find all other fingerprints within Hamming distance ``radius`` of each fingerprint.

    Returns ``(fingerprint, neighbours)``. Neighbours are split across rows into arrays of bounded
    length, and each is listed once. Input fingerprints are deduplicated and nulls are dropped.

    The bits are split into ``radius + 3`` blocks, so two neighbours match in at least three. Each
    combination of three blocks keys one hash table, equivalent to permuting them to the front.
    """
    if not 0 <= radius <= BITS - _KEY_BLOCKS:
        raise ValueError(f"the radius must be from 0 to {BITS - _KEY_BLOCKS}")
    masks = F.lit(_table_masks(radius))
    fingerprint = F.col("fingerprint")
    bucket_cols = ["table", "key"]
    distinct_fingerprints = fingerprints.select("fingerprint").dropna().distinct()
    entries = distinct_fingerprints.select(
        fingerprint, F.posexplode(masks).alias("table", "mask")
    ).select("table", fingerprint.bitwiseAND(F.col("mask")).alias("key"), fingerprint)
    # Spark can split a skewed join key when joining a materialized table, but not an aggregate.
    bucket_sizes = stored(
        entries.groupBy(bucket_cols).count().filter("count > 1"), "bucket-sizes"
    )
    candidates = stored(entries.join(bucket_sizes, bucket_cols), "block-tables")

    n_chunks = F.ceil(F.col("count") / chunk_size)
    chunks = candidates.groupBy(
        *bucket_cols, hash_bucket(n_chunks, fingerprint).alias("chunk")
    )
    chunks = stored(chunks.agg(F.collect_list(fingerprint).alias("others")), "chunks")
    probes = candidates.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1))
    )

    def is_new_neighbour(candidate: Column) -> Column:
        diff_bits = fingerprint.bitwiseXOR(candidate)
        earlier_masks = F.slice(masks, 1, F.col("table"))
        already_matched = F.exists(
            earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) == 0
        )
        return F.bit_count(diff_bits).between(1, radius) & ~already_matched

    neighbours = F.filter("others", is_new_neighbour).alias("neighbours")
    matches = probes.join(chunks, [*bucket_cols, "chunk"]).select(
        fingerprint, neighbours
    )
    return matches.filter(F.size("neighbours") > 0)


def _table_masks(radius: int) -> list[int]:
    """Return the key bitmask of each hash table as a signed 64-bit integer."""
    n_blocks = radius + _KEY_BLOCKS
    bounds = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [2**high - 2**low for low, high in pairwise(bounds)]
    masks = map(sum, combinations(block_masks, _KEY_BLOCKS))
    return [mask - 2**BITS * (mask >> BITS - 1) for mask in masks]
