"""Latent Dirichlet allocation using online variational Bayes, vectorized across documents.

Spark ML's ``LDA`` infers one document at a time and sends a full model from every partition on
every pass. This version infers blocks of documents with matrix products, using one task per core.
Both use the same random number generators, so a given seed produces the same model.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.session import cached

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A fixed, symmetric document-topic prior keeps one topic from dominating all short documents.
MIX_PRIOR = 1.0
# Each pass uses a corpus-sized sample, so its update can almost replace the previous estimate.
LEARNING_OFFSET, LEARNING_DECAY = 1.0, 0.1
# Convergence threshold for the mean absolute change in a document's per-topic word counts.
TOLERANCE = 1e-3
# Number of word counts, including padding, that a task processes per block.
BLOCK_CELLS = 2**16
# A fitted model initializes every document with the same mixture; this seed matches Spark ML's.
_FINAL_SEED = 1_421_925_485
_DIGAMMA_SERIES = (
    -1 / 12,
    691 / 32760,
    -1 / 132,
    1 / 240,
    -1 / 252,
    1 / 120,
    -1 / 12,
    0,
)


def fit(
    bags: DataFrame, n_features: int, themes: int, passes: int, seed: int
) -> np.ndarray:
    """Fit a features-by-topics matrix to documents with parallel ``features``/``counts`` arrays.

    Each pass samples roughly the corpus size with replacement. Sampling depends on the
    partitioning of ``bags`` and the row order within partitions, so both must be deterministic.
    """
    spark = bags.sparkSession
    next_seed = getattr(spark._jvm, "java.util.Random")(seed).nextLong
    sample_init = _make_init_sampler(spark)
    model = sample_init(next_seed(), themes * n_features).reshape(themes, n_features).T
    n_partitions = bags.rdd.getNumPartitions()
    id_columns = {
        "share": F.spark_partition_id(),
        "file_no": F.monotonically_increasing_id(),
    }
    with cached(bags.select("features", "counts").withColumns(id_columns)) as docs:
        docs.count()
        steps = 0
        for _ in range(passes):
            sample = docs.sample(True, 1.0, next_seed())
            # Unlike isEmpty, this does not start a task for every partition.
            if not sample.select("file_no").take(1):
                continue
            base_seed, steps = next_seed(), steps + 1
            init_gamma = np.array(
                [sample_init(base_seed + i, themes) for i in range(n_partitions)]
            )
            expected_counts = _expected_counts(sample, _word_odds(model), init_gamma)
            learning_rate = (LEARNING_OFFSET + steps) ** -LEARNING_DECAY
            model = (1 - learning_rate) * model + learning_rate * (
                expected_counts + 1 / themes
            )
    return model


def mix(
    spark: SparkSession, model: np.ndarray, features: Column | str, counts: Column | str
) -> Column:
    """Infer each document's topic distribution, as an array of weights that sum to 1."""
    broadcast_beta = spark.sparkContext.broadcast(_word_odds(model))
    n_topics = model.shape[1]
    init_gamma = _make_init_sampler(spark)(_FINAL_SEED, n_topics)

    @F.arrow_udf("array<double>")
    def weights(features: pa.Array, counts: pa.Array) -> pa.Array:
        gamma = np.tile(init_gamma, (len(features), 1))
        for rows, words, n in _iter_padded_blocks(
            features, counts, np.arange(len(features))
        ):
            gamma[rows] = _infer_mixtures(
                _gather_block_odds(broadcast_beta.value, words), n, gamma[rows]
            )
        gamma /= gamma.sum(axis=1, keepdims=True)
        return pa.ListArray.from_arrays(
            np.arange(0, gamma.size + 1, n_topics), gamma.ravel()
        )

    return weights(features, counts)


def _expected_counts(
    docs: DataFrame, exp_elog_beta: np.ndarray, init_gamma: np.ndarray
) -> np.ndarray:
    """Run the E-step and return the expected count of each feature under each topic."""
    sc = docs.sparkSession.sparkContext
    broadcast_beta = sc.broadcast(exp_elog_beta)
    topic_columns = [f"theme_{topic}" for topic in range(exp_elog_beta.shape[1])]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(broadcast_beta.value.shape[::-1])
        for batch in batches:
            # Infer each document once and weight it by the number of times it was sampled.
            doc_ids = batch["file_no"].to_numpy()
            doc_weights = np.zeros(len(batch))
            _, first_rows, repeats = np.unique(
                doc_ids, return_index=True, return_counts=True
            )
            doc_weights[first_rows], partition_ids = repeats, batch["share"].to_numpy()
            for rows, words, n in _iter_padded_blocks(
                batch["features"], batch["counts"], first_rows
            ):
                block = _gather_block_odds(broadcast_beta.value, words)
                exp_elog_theta = np.exp(
                    _digamma(_infer_mixtures(block, n, init_gamma[partition_ids[rows]]))
                )
                scales = (
                    _normalize_counts(block, n, exp_elog_theta)
                    * doc_weights[rows, None]
                )
                for total, topic_weights in zip(sums, exp_elog_theta.T):
                    np.add.at(
                        total, words.ravel(), (scales * topic_weights[:, None]).ravel()
                    )
        feature_ids = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [feature_ids, *sums[:, feature_ids]], ["feature", *topic_columns]
        )

    schema = ", ".join(
        ["feature BIGINT", *(f"{name} DOUBLE" for name in topic_columns)]
    )
    partial_sums = docs.coalesce(sc.defaultParallelism).mapInArrow(
        aggregate_partition, schema
    )
    try:
        feature_ids, *totals = (
            partial_sums.groupBy("feature").sum(*topic_columns).toArrow().columns
        )
    finally:
        broadcast_beta.destroy()
    stats = np.zeros(exp_elog_beta.shape)
    stats[feature_ids.to_numpy()] = np.column_stack(
        [total.to_numpy() for total in totals]
    )
    return stats * exp_elog_beta


def _iter_padded_blocks(
    features: pa.ListArray, counts: pa.ListArray, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of similar-length ``rows`` as (row indices, features, zero-padded counts)."""
    lengths = features.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    all_features = features.flatten().to_numpy()
    all_counts = counts.flatten().to_numpy()
    remaining = rows[np.argsort(-lengths[rows], kind="stable")]
    while len(remaining):
        positions = np.arange(lengths[remaining[0]])
        block, remaining = np.split(
            remaining, [max(1, BLOCK_CELLS // max(1, len(positions)))]
        )
        is_word = positions < lengths[block, None]
        indices = (offsets[block, None] + positions) * is_word
        yield block, all_features[indices], np.where(is_word, all_counts[indices], 0.0)


def _gather_block_odds(exp_elog_beta: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Gather a block's topic-word weights into an array of shape (documents, topics, words)."""
    return np.ascontiguousarray(exp_elog_beta.take(words, axis=0).transpose(0, 2, 1))


def _infer_mixtures(
    block: np.ndarray, counts: np.ndarray, gamma: np.ndarray
) -> np.ndarray:
    """Apply variational updates to each document's topic mixture ``gamma`` until it converges."""
    result, rows, is_active = (
        gamma.copy(),
        np.arange(len(gamma)),
        np.ones(len(gamma), bool),
    )
    while len(rows):
        exp_elog_theta = np.exp(_digamma(gamma))
        prev_gamma = gamma
        gamma = (
            exp_elog_theta
            * (block @ _normalize_counts(block, counts, exp_elog_theta)[:, :, None])[
                :, :, 0
            ]
            + MIX_PRIOR
        )
        converged = is_active & ~(np.abs(gamma - prev_gamma).mean(axis=1) > TOLERANCE)
        result[rows[converged]] = gamma[converged]
        is_active &= ~converged
        # Dropping documents copies the block, so wait until enough of them have converged.
        if np.count_nonzero(is_active) < 0.7 * len(rows):
            block, counts, gamma, rows = (
                arr[is_active] for arr in (block, counts, gamma, rows)
            )
            is_active = is_active[is_active]
    return result


def _normalize_counts(
    block: np.ndarray, counts: np.ndarray, exp_elog_theta: np.ndarray
) -> np.ndarray:
    """Divide each word's count by its total weight under the document's topic mixture."""
    return counts / ((exp_elog_theta[:, None, :] @ block)[:, 0, :] + 1e-100)


def _word_odds(model: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.exp(_digamma(model) - _digamma(model.sum(axis=0))))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma as the asymptotic series at ``x + 6`` minus six recurrence terms, paired."""
    z, pair_product = x + 6, x * (x + 5)
    recurrence_sum = (2 * x + 5) * (
        1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6)
    )
    exact = (
        np.log(z) - 0.5 / z + np.polyval(_DIGAMMA_SERIES, 1 / (z * z)) - recurrence_sum
    )
    # Spark ML's digamma is up to 3e-9 lower. Passes amplify that error, so reproduce it for parity.
    inv_square = 1 / np.square(x + np.maximum(0, np.ceil(49 - x)))
    return exact - inv_square * inv_square * (1 / 60 - inv_square / 126)


def _make_init_sampler(spark: SparkSession) -> Callable[[int, int], np.ndarray]:
    """Return a sampler of gamma-distributed initial values (mean 1) that takes a 64-bit seed."""
    rng = getattr(spark._jvm, "org.apache.commons.math3.random.MersenneTwister")()
    basis = getattr(spark._jvm, "breeze.stats.distributions.RandBasis")(rng)
    gamma_dist = getattr(spark._jvm, "breeze.stats.distributions.Gamma")(
        100.0, 0.01, basis
    )
    # Pass two ints: a small scalar seed would select the 32-bit overload and change the sequence.
    seed_parts = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)

    def sample(seed: int, count: int) -> np.ndarray:
        seed_parts[0], seed_parts[1] = (
            np.array([seed % 2**64], ">u8").view(">i4").tolist()
        )
        rng.setSeed(seed_parts)
        return np.fromstring(gamma_dist.sample(count).mkString(","), sep=",")

    return sample
