"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

Documents that share a signature band are candidates. Candidate pairs are never materialized as
rows. Instead, documents are partitioned into bounded batches, where a task verifies similarity on
the full shingle sets and emits only the edges that merge two components. This takes two passes:

1. Documents are blocked by anchor, the smallest id in any of their buckets. This is cheap and
   resolves nearly every bucket.
2. Buckets that still span several components are split into tiles and screened with a bitmap
   filter that has no false negatives. The few remaining candidates are then verified.

The result is equivalent to verifying every candidate pair, regardless of bucket size.
Aggregates are materialized before being joined back, since only then can Spark split skewed keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.llm.batches import configure_arrow_batch_size, splitmix64, slice_batches
from tallybrook.llm.components import find_component_roots
from tallybrook.llm.corpus import hash_bucket, text_or_empty
from tallybrook.llm.minhash import (
    band_keys,
    parity_bitmaps,
    candidate_pair_mask,
    meets_jaccard_threshold,
    shingle_sets,
    super_minhash,
)
from tallybrook.operators.groups import semi_join_keys, anti_join_keys
from tallybrook.session import materialize, stored

# When sizing blocks, a document counts as one unit per this many shingles, rounded up.
_SHINGLES_PER_PLACE = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is 3e-6 for pairs at a similarity of 0.8 and
    7e-9 at 0.85. ``block_size`` bounds the work per task and does not affect the result.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_size: int = 256

    def __post_init__(self):
        if not 0 < self.similarity <= 1 or not 0 < self.bands * self.band_rows <= 256:
            raise ValueError(
                "the similarity must be in (0, 1], and a signature has 1 to 256 slots"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(1_000_000)


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` per row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Texts that are null or contain no words have no shingles or edges. Rows with the same id form
    one node with the edges of all their texts. Rows with a null id are never matched or dropped.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketches = stored(_compute_sketches(texts, likeness), "sketches")
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    # Identical shingle sets always match, so search with only one representative of each.
    representative = F.min(F.struct("doc_id", "n_shingles", "bands", "bitmap")).alias(
        "first"
    )
    unique_sketches = stored(
        valid_sketches.groupBy("digest")
        .agg(representative)
        .select("digest", "first.*"),
        "sets",
    )
    duplicate_edges = valid_sketches.select(
        "digest", F.col("doc_id").alias("node")
    ).join(unique_sketches.select("digest", F.col("doc_id").alias("parent")), "digest")
    duplicate_edges = stored(
        duplicate_edges.filter("node != parent").select("node", "parent").distinct(),
        "copies",
    )

    roots = find_component_roots(
        _find_links(unique_sketches, texts, likeness).unionByName(duplicate_edges)
    )
    return _with_component_id(
        sketches.select("doc_id", "n_shingles"), roots
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per near-duplicate cluster, preserving all columns.

    Rows with the same id and text are deduplicated. All rows with a null id are retained.
    """
    row_counts = find_near_duplicates(docs, likeness).groupBy("doc_id", "kept").count()
    duplicates = stored(
        row_counts.filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)"), "dropped"
    )
    unique_docs = anti_join_keys(docs, duplicates.select("doc_id"))
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_keys(docs, repeated_ids).dropDuplicates(["doc_id", "text"])
    )


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches):
            sets = shingle_sets(chunk["text"], likeness.shingle_words)
            signatures = super_minhash(sets, likeness.bands * likeness.band_rows)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sets.sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(hashes.tobytes())
                        for hashes in sets.split()
                    ],
                    "bands": list(band_keys(signatures, likeness.bands)),
                    "bitmap": parity_bitmaps(sets),
                }
            )

    schema = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, bands ARRAY<BIGINT>, bitmap BINARY"
    return texts.mapInArrow(sketch_batches, schema)


def _find_links(
    sketches: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``(node, parent)`` edges with the same connectivity as all verified candidate pairs."""
    members = stored(_shared_buckets(sketches), "buckets")
    anchors = members.groupBy("doc_id").agg(F.min("bucket").alias("anchor"))
    anchored_docs = anchors.join(
        sketches.select("doc_id", "n_shingles", "bitmap"), "doc_id"
    )
    candidates = stored(
        _assign_blocks(materialize(anchored_docs), likeness.block_size), "candidates"
    )
    texts = stored(
        semi_join_keys(texts, candidates.select("doc_id")).distinct(), "candidate-texts"
    )

    batch_id = F.explode(F.array_distinct(F.array("block", "other_block"))).alias(
        "batch"
    )
    initial_batches = candidates.select(
        batch_id, "doc_id", F.col("doc_id").alias("component_id")
    )
    roots = find_component_roots(_verify_candidates(initial_batches, texts, likeness))

    unresolved = _unresolved_candidate_batches(
        members, _with_component_id(candidates, roots), likeness
    )
    return roots.toDF("node", "parent").unionByName(
        _verify_candidates(unresolved, texts, likeness)
    )


def _shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, doc_id)`` for band keys shared by multiple documents.

    Buckets are keyed by their smallest document id, which merges the many redundant buckets that
    near-duplicates share across bands.
    """
    entries = sketches.select(F.explode("bands").alias("key"), "doc_id")
    keys = entries.groupBy("key").agg(
        F.min("doc_id").alias("bucket"), F.count("*").alias("n")
    )
    shared_keys = stored(keys.filter("n > 1").drop("n"), "shared-keys")
    return entries.join(shared_keys, "key").select("bucket", "doc_id").distinct()


def _assign_blocks(anchored_docs: DataFrame, block_size: int) -> DataFrame:
    """Hash each anchor's documents into blocks with two salts, so large clusters stay connected."""
    size_units = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE))
    block_counts = anchored_docs.groupBy("anchor").agg(
        F.ceil(size_units / block_size).alias("n_blocks")
    )

    def block_id(salt: int) -> Column:
        return F.xxhash64(
            "anchor", hash_bucket(F.col("n_blocks"), "doc_id", F.lit(salt))
        )

    return anchored_docs.join(materialize(block_counts), "anchor").select(
        "doc_id",
        "n_shingles",
        "bitmap",
        block_id(0).alias("block"),
        block_id(1).alias("other_block"),
    )


def _with_component_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _verify_candidates(
    batches: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Verify ``(batch, doc_id, component_id)`` batches and return edges between components."""

    def merge_components(batch: pa.Table) -> pa.Table:
        sets, bitmaps = [], []
        for chunk in slice_batches(batch.to_batches()):
            chunk_sets = shingle_sets(chunk["text"], likeness.shingle_words)
            sets += chunk_sets.split()
            bitmaps += parity_bitmaps(chunk_sets).to_pylist()
        order = np.argsort([len(hashes) for hashes in sets], kind="stable")
        sets, bitmaps = [sets[index] for index in order], [
            bitmaps[index] for index in order
        ]
        sizes = np.array([len(hashes) for hashes in sets])
        threshold = likeness.ratio

        initial_roots = batch["component_id"].to_numpy()[order]
        roots = initial_roots.copy()
        for i, is_candidate in enumerate(
            candidate_pair_mask(sizes, bitmaps, threshold)
        ):
            for j in np.flatnonzero(is_candidate & (roots != roots[i])):
                min_root, max_root = sorted((roots[i], roots[j]))
                if min_root != max_root and _is_similar(sets[i], sets[j], threshold):
                    roots[roots == max_root] = min_root
        return pa.table({"node": initial_roots, "parent": roots}).filter(
            initial_roots != roots
        )

    grouped = batches.join(texts, "doc_id").groupBy("batch")
    return stored(
        grouped.applyInArrow(merge_components, "node BIGINT, parent BIGINT"), "links"
    )


def _is_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    diff_size = len(np.setxor1d(left, right, assume_unique=True))
    return meets_jaccard_threshold(diff_size, len(left) + len(right), threshold)


def _unresolved_candidate_batches(
    members: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Build batches covering every candidate pair that could still merge two components.

    Each batch corresponds to a pair of blocks, so a document appears in it only once, regardless
    of how many candidate matches it has there or how many bands they share.
    """

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("n_shingles")
        sizes = tile["n_shingles"].to_numpy()
        bitmaps = tile["bitmap"].to_pylist()
        components = tile["component_id"].to_numpy()
        blocks = tile["block"].to_numpy()
        is_candidate = candidate_pair_mask(sizes, bitmaps, likeness.ratio)
        is_candidate &= (components != components[:, None]) & (
            blocks != blocks[:, None]
        )
        left, right = np.nonzero(is_candidate | is_candidate.T)
        block_hashes = splitmix64(blocks.view(np.uint64)).view(np.int64)
        matches = tile.select(["doc_id", "component_id"]).take(left)
        matches = matches.add_column(
            0, "batch", pa.array(block_hashes[left] ^ block_hashes[right])
        )
        return matches.group_by(matches.column_names, use_threads=False).aggregate([])

    assignments = members.join(
        candidates.select("doc_id", "component_id", "block"), "doc_id"
    )
    tiles = _assign_tiles(assignments, likeness.block_size).join(candidates, "doc_id")
    schema = "batch BIGINT, doc_id BIGINT, component_id BIGINT"
    return tiles.groupBy("tile").applyInArrow(find_tile_candidates, schema).distinct()


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Return ``(tile, doc_id)`` such that every unresolved pair in a bucket shares a tile.

    A tile is a pair of chunks from one bucket. Chunks of the largest component are not compared
    with each other, so a bucket with one huge component and a few other documents takes linear time.
    """
    n = F.col("n")
    main_component = F.max(F.struct("n", "component_id"))
    n_outer = F.ceil((F.sum(n) - main_component["n"]) / block_size)
    unresolved_buckets = (
        members.groupBy("bucket", "component_id")
        .agg(
            F.count("*").alias("n"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            main_component["component_id"].alias("main"),
            n_outer.alias("n_outer"),
            F.ceil(main_component["n"] / block_size).alias("n_main"),
            (F.min("low") != F.max("high")).alias("spans_blocks"),
        )
        .filter("n_outer > 0 AND spans_blocks")
    )
    is_main = F.expr("component_id = main")
    n_outer = F.col("n_outer")
    n_main = F.col("n_main")
    chunk_id = F.when(is_main, n_outer + hash_bucket(n_main, "doc_id"))
    n_paired_chunks = F.when(is_main, n_outer).otherwise(n_outer + n_main)
    chunk_pairs = members.join(materialize(unresolved_buckets), "bucket").select(
        "bucket",
        "doc_id",
        chunk_id.otherwise(hash_bucket(n_outer, "doc_id")).alias("own"),
        F.explode(F.sequence(F.lit(0), n_paired_chunks - 1)).alias("met"),
    )
    tile_id = F.xxhash64("bucket", F.least("own", "met"), F.greatest("own", "met"))
    return chunk_pairs.select(tile_id.alias("tile"), "doc_id")
