"""Exact maximum inner product search, evaluated score-at-a-time on an impact-ordered index.

Each index shard holds a posting list of vectors for every dimension and quantized value (impact).
The search accumulates scores from these segments in descending order of absolute impact, while
bounding each query's error from unread segments and rounding. A query terminates once that bound
leaves only a few top-k candidates, which are then rescored exactly. Sparse or skewed vectors allow
early termination; dense, uniform ones require scanning most of the index.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.llm.batches import lengths_to_segment_ids, concat_ranges, run_start_mask
from tallybrook.llm.corpus import hash_bucket
from tallybrook.operators.groups import top_per_key
from tallybrook.session import stored

SHARD_VECTORS = 4096
BLOCK_QUERIES = 4096
MAX_IMPACT = 32
_QUERIES_PER_BATCH = 256
# A query can terminate early once at most this many times k candidates remain to be rescored.
_RESCORED_PER_RESULT = 16
_MAX_SQUARED_NORM = 2.0**62

_INDEX_SCHEMA = (
    "shard BIGINT, vec_ids ARRAY<BIGINT>, components ARRAY<BIGINT>, dimensions ARRAY<BIGINT>, "
    "impacts ARRAY<BIGINT>, starts ARRAY<BIGINT>, postings ARRAY<BIGINT>"
)


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing each ``embedding`` value to ``floor(scale * x)``.

    Rows are dropped if the id or the vector is null, if a component is null or not finite, or if
    the norm is so large that scores could overflow 64 bits.
    """

    def apply_scale(x: Column) -> Column:
        return x.cast("double") * scale

    # Null and non-finite components propagate to the sum and fail the comparison.
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + apply_scale(x) ** 2
    )
    valid_embeddings = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm <= _MAX_SQUARED_NORM)
    )
    vector = F.transform("embedding", lambda x: F.floor(apply_scale(x)))
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def build_index(
    vectors: DataFrame, vectors_per_shard: int = SHARD_VECTORS
) -> DataFrame:
    """Materialize an index of the distinct ``(vec_id, vector)`` pairs, with one row per shard."""
    n_shards = max(1, -(-vectors.count() // vectors_per_shard))
    sharded = vectors.distinct().withColumn(
        "shard", hash_bucket(n_shards, "vec_id", "vector")
    )
    return stored(
        sharded.groupBy("shard").applyInArrow(_index_shard, _INDEX_SCHEMA), "index"
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return the top ``k`` ``(query_id, rank, vec_id, score)`` per ``(vec_id, vector)`` query.

    Ties go to the smaller id, and a query's own id is excluded. Missing components count as 0.
    Queries are deduplicated; different query vectors with the same id share a ranking.
    """
    if k < 1:
        raise ValueError("k must be positive")
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_blocks = max(1, -(-queries.count() // block_queries))

    def explode_range(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1)))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if len(shard):
            searcher = _Shard(shard)
            results += [
                searcher.best(batch, k)
                for batch in block.to_batches(_QUERIES_PER_BATCH)
            ]
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    query_blocks = queries.distinct().withColumn(
        "block", hash_bucket(n_blocks, "vec_id", "vector")
    )
    cogroup_keys = ["shard", "block"]
    shard_results = (
        index.withColumn("block", explode_range(n_blocks))
        .groupBy(cogroup_keys)
        .cogroup(
            query_blocks.withColumn("shard", explode_range(n_shards)).groupBy(
                cogroup_keys
            )
        )
        .applyInArrow(search_shard, "query_id BIGINT, vec_id BIGINT, score BIGINT")
    )
    ranked = top_per_key(
        shard_results, "query_id", [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _index_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    matrix = _to_matrix(rows["vector"].combine_chunks())
    step = max(1, -(-np.abs(matrix).max() // MAX_IMPACT))
    quantized = (2 * matrix + step) // (2 * step)
    postings, dimensions = np.nonzero(quantized)
    impacts = quantized[postings, dimensions]
    order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
    postings = postings[order]
    dimensions = dimensions[order]
    impacts = impacts[order]
    starts = np.flatnonzero(run_start_mask(impacts, dimensions))
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "vec_ids": [rows["vec_id"].to_numpy()],
            "components": [matrix.reshape(-1)],
            "dimensions": [dimensions[starts]],
            "impacts": [impacts[starts]],
            "starts": [starts],
            "postings": [postings],
        }
    )


def _to_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


class _Shard:
    """A searchable shard loaded from one index row, with its vectors sorted by id."""

    def __init__(self, row: pa.Table):
        def read_field(name: str) -> np.ndarray:
            return row[name][0].values.to_numpy()

        self._ids = read_field("vec_ids")
        self._dimensions = read_field("dimensions")
        self._vectors = read_field("components").reshape(len(self._ids), -1)
        self._impacts = read_field("impacts")
        self._postings = np.split(read_field("postings"), read_field("starts")[1:])

    def best(self, queries: pa.RecordBatch, k: int) -> np.ndarray:
        """Return each query's top ``k`` as a 3 x N array of query ids, vector ids and scores."""
        query_ids = queries["vec_id"].to_numpy()
        width = self._vectors.shape[1]
        weights = _to_matrix(queries["vector"], width)[:, :width]
        results = [np.zeros((3, 0), np.int64)]
        for query_idx, candidates in self._possible_members(
            query_ids, weights, k
        ).items():
            scores = self._vectors[candidates] @ weights[query_idx]
            top_k = np.argsort(-scores, kind="stable")[:k]
            results.append(
                [
                    np.full(len(top_k), query_ids[query_idx]),
                    self._ids[candidates[top_k]],
                    scores[top_k],
                ]
            )
        return np.concatenate(results, axis=1)

    def _possible_members(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> dict[int, np.ndarray]:
        """Return each query's candidates: the vectors that cannot be ruled out of its top ``k``.

        Pruning is attempted each time the impact threshold halves.
        """
        candidates, n_read = {}, 0
        active_queries = np.arange(len(query_ids))
        weights = weights.T.astype(np.float64, order="C")
        # Partial scores are integers far below 2**53, so float64 represents them exactly.
        scores = np.where(self._ids[:, None] == query_ids, -np.inf, 0.0)
        kth = max(0, len(self._ids) - k)
        impact_threshold = MAX_IMPACT
        while len(active_queries):
            impact_threshold //= 2
            read_end = np.count_nonzero(np.abs(self._impacts) > impact_threshold)
            for segment in range(n_read, read_end):
                contribution = (
                    self._impacts[segment] * weights[self._dimensions[segment]]
                )
                scores[self._postings[segment]] += contribution
            n_read = read_end

            # The error per dimension is at most its largest unread impact plus the rounding error.
            max_unread_impact = np.zeros(len(weights))
            np.maximum.at(
                max_unread_impact,
                self._dimensions[n_read:],
                np.abs(self._impacts[n_read:]),
            )
            error_bound = (max_unread_impact + 0.5) @ np.abs(weights)
            score_threshold = np.partition(scores, kth, axis=0)[kth] - 2 * error_bound
            is_candidate = (scores >= score_threshold) & np.isfinite(scores)
            is_done = (is_candidate.sum(axis=0) <= _RESCORED_PER_RESULT * k) | (
                impact_threshold == 0
            )
            candidates.update(
                zip(
                    active_queries[is_done],
                    map(np.flatnonzero, is_candidate.T[is_done]),
                )
            )
            active_queries = active_queries[~is_done]
            scores = scores.compress(~is_done, axis=1)
            weights = weights.compress(~is_done, axis=1)
        return candidates
