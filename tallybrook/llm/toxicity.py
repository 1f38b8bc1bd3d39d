"""Toxicity classifier using mean-pooled character n-gram embeddings and a linear softmax layer.

A word vector is the sum of its character n-gram embeddings, so an unseen misspelling shares
most of its n-grams with the intended word. Word vectors are averaged over windows that cover
the whole text. The text's score is the maximum window score, so a long clean text cannot
dilute a toxic passage.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    configure_arrow_batch_size,
    concat_ranges,
    run_start_mask,
    splitmix64,
    slice_batches,
    split_words,
)
from tallybrook.llm.corpus import sanitize_utf8

THRESHOLD = 0.5
# Shorter n-grams of toxic words also occur in too many benign words.
NGRAM_LENGTHS = range(4, 7)
NGRAM_BUCKETS = 2**21
WINDOW_WORDS = 256
# Zero-pad shorter windows so that a single word cannot dominate the score of a short text.
MIN_WORDS = 128
_EDGE_PUNCTUATION = ".,;:!?\"'()[]"
# Pseudocount for smoothing n-gram log ratios, split according to the overall label distribution.
_PRIOR_COUNT = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training sample limits.

    Labelled documents are sampled in pseudo-random order until there are ``max_examples``
    of them or their total text size reaches ``max_bytes``.
    """

    max_examples: int = 20_000
    max_bytes: int = 80 * 1024 * 1024
    embedded_grams: int = 50_000
    dimensions: int = 8
    steps: int = 50
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Model with one embedding per n-gram bucket in ``buckets``; others map to zero vectors."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        bags = _NgramBags.of(texts).restricted_to(self.buckets)
        return self.probability(bags.worst(bags.means(self.margins())))

    def margins(self) -> np.ndarray:
        """Return each n-gram's contribution to the margin (toxic logit minus clean logit).

        The output layer is linear, so averaging margins equals applying it to averaged embeddings.
        """
        return self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])

    def probability(self, margin: np.ndarray) -> np.ndarray:
        """Compute the two-class softmax, using tanh to avoid overflow."""
        return 0.5 + 0.5 * np.tanh((margin + self.bias[1] - self.bias[0]) / 2)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Other labels and null ids are ignored. Duplicate ids yield one example, which is toxic if any
    of its labels is 1. Training runs on a bounded sample in one task, and only the model is
    collected. With no toxic examples, the model classifies every text as clean.
    """
    configure_arrow_batch_size(docs.sparkSession)
    sort_key = F.xxhash64("doc_id", F.lit(config.seed))
    sampled_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(sort_key)
        .limit(config.max_examples)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sample = texts.groupBy("doc_id", "toxic").agg(F.max(sanitize_utf8()).alias("text"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"arrays": [pickle.dumps(vars(_fit(batches, config)))]})

    sorted_sample = sample.repartition(1).sortWithinPartitions(sort_key)
    model_rows = sorted_sample.mapInArrow(fit, "arrays BINARY").collect()
    return (
        ToxicityModel(**pickle.loads(model_rows[0].arrays))
        if model_rows
        else _fit([], config)
    )


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return the probability that ``text`` is toxic; null and wordless texts get the baseline."""
    configure_arrow_batch_size(spark)
    broadcast_params = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        local_model = ToxicityModel(**broadcast_params.value)
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([local_model.score(batch["text"]) for batch in batches])
        )

    return score(sanitize_utf8())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows scoring below ``threshold``, unchanged. Each row is scored on its text alone."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < threshold)


@dataclass(frozen=True)
class _NgramBags:
    """Sparse text representation that maps n-grams to distinct words and words to windows."""

    n_words: int
    gram: np.ndarray
    gram_word: np.ndarray
    token_word: np.ndarray
    token_window: np.ndarray
    window_size: np.ndarray
    windows_per_text: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> _NgramBags:
        words = split_words(pc.utf8_lower(texts))
        n_windows = np.maximum(1, -(-words.counts // WINDOW_WORDS))
        text_ids = lengths_to_segment_ids(words.counts)
        local_window_ids = (
            concat_ranges(0, words.counts)
            * n_windows[text_ids]
            // words.counts[text_ids]
        )
        window_ids = lengths_to_offsets(n_windows)[text_ids] + local_window_ids
        sizes = np.maximum(
            np.bincount(window_ids, minlength=n_windows.sum()), MIN_WORDS
        )
        ngrams = _hash_char_ngrams(words.vocabulary)
        return _NgramBags(
            len(words.vocabulary), *ngrams, words.ids, window_ids, sizes, n_windows
        )

    def restricted_to(self, buckets: np.ndarray) -> _NgramBags:
        """Keep only n-grams in ``buckets``, reindexed by position, and tokens that contain them."""
        bucket_index = np.full(NGRAM_BUCKETS, -1, np.int32)
        bucket_index[buckets] = np.arange(len(buckets))
        gram = bucket_index[self.gram]
        gram, gram_word = gram[gram >= 0], self.gram_word[gram >= 0]
        has_ngrams = (np.bincount(gram_word, minlength=self.n_words) > 0)[
            self.token_word
        ]
        tokens = self.token_word[has_ngrams], self.token_window[has_ngrams]
        return _NgramBags(
            self.n_words,
            gram,
            gram_word,
            *tokens,
            self.window_size,
            self.windows_per_text,
        )

    def means(self, per_gram: np.ndarray) -> np.ndarray:
        """Sum the n-gram values of each word, then average the words in each window."""
        per_word = np.bincount(self.gram_word, per_gram[self.gram], self.n_words)
        sums = np.bincount(
            self.token_window, per_word[self.token_word], len(self.window_size)
        )
        return sums / self.window_size

    def gradient(self, per_window: np.ndarray, n_grams: int) -> np.ndarray:
        """Backpropagate a gradient through :meth:`means`."""
        per_token = (per_window / self.window_size)[self.token_window]
        per_word = np.bincount(self.token_word, per_token, self.n_words)
        return np.bincount(self.gram, per_word[self.gram_word], n_grams)

    def worst(self, per_window: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(
            per_window, lengths_to_offsets(self.windows_per_text)[:-1]
        )

    def mentions(self, text_mask: np.ndarray) -> np.ndarray:
        """Count each n-gram over the distinct (text, word) pairs selected by ``text_mask``."""
        text_ids = lengths_to_segment_ids(self.windows_per_text)[self.token_window]
        pairs = np.sort(
            (text_ids * self.n_words + self.token_word)[text_mask[text_ids]]
        )
        per_word = np.bincount(
            pairs[run_start_mask(pairs)] % self.n_words, minlength=self.n_words
        )
        return np.bincount(self.gram, per_word[self.gram_word], NGRAM_BUCKETS)


def _hash_char_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and word index of every character n-gram in each ``<word>``."""
    trimmed = pc.ascii_trim(vocabulary, _EDGE_PUNCTUATION)
    word_ids = lengths_to_segment_ids(pc.utf8_length(trimmed).to_numpy() + 2).astype(
        np.int32
    )
    delimited = f"<{'><'.join(trimmed.to_numpy(zero_copy_only=False))}>".encode(
        "utf-32-le"
    )
    code_points = np.frombuffer(delimited, np.uint32)[: len(word_ids)].astype(np.uint64)
    hashes = code_points
    buckets = []
    ngram_word_ids = []
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = hashes[:-1] * np.uint64(0x100000001B3) + code_points[length - 1 :]
        if length in NGRAM_LENGTHS:
            in_one_word = word_ids[: len(hashes)] == word_ids[length - 1 :]
            buckets.append(
                (splitmix64(hashes[in_one_word]) & (NGRAM_BUCKETS - 1)).astype(np.int32)
            )
            ngram_word_ids.append(word_ids[length - 1 :][in_one_word])
    return np.concatenate(buckets), np.concatenate(ngram_word_ids)


def _fit(batches: Iterable[pa.RecordBatch], config: TrainingConfig) -> ToxicityModel:
    """Jointly train the embeddings and output layer with full-batch Adam on cross-entropy loss.

    Only a few words signal toxicity, while thousands of rare n-grams could overfit the sample.
    Each n-gram's learning rate therefore scales with its squared toxic-to-clean log ratio.
    """
    sample = _limit_sample_bytes(batches, config.max_bytes)
    log_ratios = _ngram_log_ratios(sample)
    buckets = np.argsort(-log_ratios, kind="stable")[: config.embedded_grams]
    buckets = buckets[log_ratios[buckets] > 0]
    examples = [
        (_NgramBags.of(texts).restricted_to(buckets), labels)
        for texts, labels in sample
    ]

    model = ToxicityModel(
        buckets,
        np.zeros((len(buckets), config.dimensions)),
        np.random.default_rng(config.seed).normal(size=(config.dimensions, 2)),
        np.array([1.0, -1.0]),
    )
    lr_scale = (log_ratios[buckets, None] / log_ratios.max()) ** 2
    learning_rate = config.learning_rate
    optimizers = [
        _Adam(model.embeddings, learning_rate * lr_scale),
        _Adam(model.weights, learning_rate),
        _Adam(model.bias, learning_rate),
    ]
    for _ in range(config.steps):
        for optimizer, gradient in zip(optimizers, _gradients(model, examples)):
            optimizer.step(gradient)
    return model


def _limit_sample_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> list[tuple[pa.Array, np.ndarray]]:
    """Return the texts that start within the first ``max_bytes`` bytes, with their labels."""
    sample, n_bytes = [], 0
    for batch in slice_batches(batches):
        offsets = n_bytes + lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy()
        )
        batch = batch[: np.count_nonzero(offsets[:-1] < max_bytes)]
        n_bytes = offsets[-1]
        if len(batch):
            sample.append((batch["text"], batch["toxic"].to_numpy()))
    return sample


def _ngram_log_ratios(sample: list[tuple[pa.Array, np.ndarray]]) -> np.ndarray:
    """Return the smoothed log ratio of each n-gram's frequency in toxic versus clean texts."""
    clean, toxic = np.zeros((2, NGRAM_BUCKETS))
    for texts, labels in sample:
        bags = _NgramBags.of(texts)
        clean += bags.mentions(labels == 0)
        toxic += bags.mentions(labels == 1)
    toxic_prior = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    return np.log(
        (toxic / toxic_prior + _PRIOR_COUNT)
        / (clean / (1 - toxic_prior) + _PRIOR_COUNT)
    )


def _gradients(
    model: ToxicityModel, examples: list[tuple[_NgramBags, np.ndarray]]
) -> list[np.ndarray]:
    """Compute the loss gradients with respect to the embeddings, weights and bias."""
    margins = model.margins()
    d_margins, d_bias = np.zeros(len(margins)), 0.0
    for bags, labels in examples:
        scores = bags.means(margins)
        text_ids = lengths_to_segment_ids(bags.windows_per_text)
        max_scores = bags.worst(scores)
        errors = model.probability(max_scores) - labels
        d_margins += bags.gradient(
            errors[text_ids] * (scores == max_scores[text_ids]), len(margins)
        )
        d_bias += errors.sum()
    d_logits = np.outer(d_margins, [-1, 1])
    return [
        d_logits @ model.weights.T,
        model.embeddings.T @ d_logits,
        d_bias * np.array([-1, 1]),
    ]


class _Adam:
    """Adam optimizer that updates one parameter array in place."""

    def __init__(self, values: np.ndarray, learning_rate: np.ndarray | float):
        self._values, self._rate = values, learning_rate
        self._mean = self._square = self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        mean = self._mean / (1 - 0.9**self._steps)
        rms = np.sqrt(self._square / (1 - 0.99**self._steps))
        self._values -= self._rate * mean / (rms + 1e-8)
