import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybrook.llm import queries
from tallybrook.llm.search import build_index, quantize_embeddings, search
from tests.building import make_df
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.texts import with_conflicting_columns

VECTOR_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"
EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"
RNG = np.random.default_rng(0)
MATRICES = {
    "dense": RNG.integers(-150, 150, (900, 24)),
    "sparse": RNG.integers(-9000, 9000, (900, 60)) * (RNG.random((900, 60)) < 0.05),
    "tied": RNG.integers(-1, 2, (900, 3)),
    "one huge": np.vstack([np.full((1, 8), 10**8), RNG.integers(-50, 50, (899, 8))]),
}


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        scores = matrix @ matrix[query_id]
        top_ids = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ][:k]
        yield from (
            (query_id, rank, i, int(scores[i])) for rank, i in enumerate(top_ids, 1)
        )


@pytest.mark.parametrize("kind", MATRICES)
def test_search_matches_brute_force(spark, kind):
    vectors_df = make_df(spark, VECTOR_SCHEMA, list(enumerate(MATRICES[kind].tolist())))
    result_df = search(
        build_index(vectors_df, 400),
        vectors_df.filter("vec_id < 600"),
        3,
        block_queries=300,
    )
    assert_rows(result_df, brute_force_top_k(MATRICES[kind], range(600), 3))


def test_early_termination_skips_low_impact_postings(spark):
    matrix = RNG.integers(-20, 20, (500, 16))
    matrix[:8, 0] = 320
    vectors_df = make_df(spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist())))
    # Corrupt the low-impact postings so that reading any of them raises an error.
    low_impact_start = F.expr(
        "starts[size(filter(impacts, impact -> abs(impact) > 2))]"
    )
    corrupted = F.transform(
        "postings", lambda x, i: F.when(i < low_impact_start, x).otherwise(10**6)
    )
    index_df = build_index(vectors_df).withColumn("postings", corrupted)
    assert_rows(
        search(index_df, vectors_df.filter("vec_id < 8"), 5),
        brute_force_top_k(matrix, range(8), 5),
    )


def test_search_handles_invalid_duplicate_and_ragged_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (3, []),
        (4, [0.0, 1.0, 7.0]),
    ]
    rows += [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [1e30]),
    ]
    embeddings_df = make_df(spark, EMBEDDING_SCHEMA, [*rows, (None, [1.0])])
    vectors_df = quantize_embeddings(
        with_conflicting_columns(embeddings_df, "vector", "shard", "score"), 256
    )
    result_df = search(build_index(vectors_df), vectors_df.filter("vec_id = 1"), 5)
    assert_rows(result_df, [(1, 1, 2, 128 * 256), (1, 2, 3, 0), (1, 3, 4, -256)])


@pytest.mark.parametrize("rows", [[], [(1, [0, 0])]])
def test_search_without_neighbors_returns_no_rows(spark, rows):
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows)
    assert search(build_index(vectors_df), vectors_df, 5).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.nearest_vectors(spark, data_dir)
    assert_matches_sql(result_df, queries.NEAREST_VECTORS_SQL, data_dir)
