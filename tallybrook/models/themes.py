"""Topic modelling for a collection of files, using latent Dirichlet allocation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.models import lda
from tallybrook.operators.groups import top_per_key, with_running_total
from tallybrook.operators.words import count_words
from tallybrook.session import (
    materialize,
    overridden,
    shuffle_width,
    small_split_settings,
    stored,
)

THEME_SCHEMA = "topic_id INT, leading_words ARRAY<STRING>, word_weights ARRAY<DOUBLE>"
WEIGHT_SCHEMA = "topic_id INT, word STRING, weight DOUBLE"
MIX_SCHEMA = "file_path STRING, topic_id INT, weight DOUBLE"


@dataclass(frozen=True)
class Themes:
    """Top ``words`` per topic, all topic-word ``weights``, and per-file topic ``mixes``."""

    words: DataFrame
    weights: DataFrame
    mixes: DataFrame


@dataclass(frozen=True)
class ThemeSettings:
    """LDA hyperparameters, which bound the model size regardless of corpus or vocabulary size."""

    themes: int = 12
    leading_words: int = 10
    # Beyond this vocabulary size, words share feature indices instead of being dropped.
    features: int = 2**17
    # Maximum document frequency; more common words do not help distinguish topics.
    max_file_share: float = 0.3
    passes: int = 15
    seed: int = 7


def learn_themes(files: DataFrame, settings: ThemeSettings = ThemeSettings()) -> Themes:
    """Fit topics to ``(file_path, body)`` and assign each file topic weights that sum to 1.

    Every pass samples from all files and uses all words within the document frequency bounds. Files
    with no such words get uniform weights. If the vocabulary is empty, so are the results.
    """
    spark = files.sparkSession
    with overridden(spark, small_split_settings(spark)):
        counts = stored(count_words(files, "body", by=["file_path"]), "file-words")
    vocabulary = _build_vocabulary(counts, files.count(), settings)
    n_features = min(vocabulary.count(), settings.features)
    if not n_features:
        schemas = THEME_SCHEMA, WEIGHT_SCHEMA, MIX_SCHEMA
        return Themes(*(spark.createDataFrame([], schema) for schema in schemas))

    # Fitting takes far more time per byte than reading, so repartition to use all cores.
    counts = counts.join(vocabulary, "word").repartition(
        shuffle_width(spark), "file_path"
    )
    bag = F.collect_list(F.struct("word", "feature", "n")).alias("bag")
    bags = materialize(
        counts.groupBy("file_path").agg(bag).sortWithinPartitions("file_path")
    )
    lda_columns = {"features": F.col("bag.feature"), "counts": F.col("bag.n")}
    lda_columns = {
        name: column.cast("array<int>") for name, column in lda_columns.items()
    }
    model = lda.fit(
        bags.withColumns(lda_columns),
        n_features,
        settings.themes,
        settings.passes,
        settings.seed,
    )

    doc_topics = stored(
        bags.withColumn("mix", lda.mix(spark, model, **lda_columns)), "mixes"
    )
    uniform = F.array_repeat(F.lit(1 / settings.themes), settings.themes)
    mixtures = (
        files.select("file_path")
        .join(doc_topics, "file_path", "left")
        .select(
            "file_path",
            F.posexplode(F.coalesce("mix", uniform)).alias("topic_id", "weight"),
        )
    )
    weights = _word_weights(doc_topics, model)
    return Themes(_top_words(weights, settings.leading_words), weights, mixtures)


def _build_vocabulary(
    counts: DataFrame, n_files: int, settings: ThemeSettings
) -> DataFrame:
    """Return ``(word, feature)`` for words with a document frequency between 2 and the maximum.

    Features are assigned round-robin by frequency, so common words collide only with rare ones.
    """
    max_doc_freq = max(2, settings.max_file_share * n_files)
    doc_freqs = (
        counts.groupBy("word").count().filter(F.col("count").between(2, max_doc_freq))
    )
    ranked = with_running_total(doc_freqs, [F.desc("count"), "word"], "count")
    feature = (F.col("position") - 1) % settings.features
    return stored(ranked.select("word", feature.alias("feature")), "vocabulary")


def _word_weights(doc_topics: DataFrame, model: np.ndarray) -> DataFrame:
    """Compute topic-word weights by allocating each word occurrence across its file's topics.

    Per-file mixtures distinguish words that share a feature. Topics are exploded only after
    aggregating by word, which limits the fan-out to vocabulary size times topic count.
    """
    feature_probs = pa.table(
        {"feature": np.arange(len(model)), "odds": list(model / model.sum(axis=0))}
    )
    feature_lookup = F.broadcast(doc_topics.sparkSession.createDataFrame(feature_probs))
    joint_probs = [
        F.col("mix")[topic] * F.col("odds")[topic] for topic in range(model.shape[1])
    ]
    word_counts = (
        doc_topics.select("mix", F.inline("bag"))
        .join(feature_lookup, "feature")
        .withColumn("scale", F.col("n") / _pairwise_sum(joint_probs))
        .groupBy("word")
        .agg(
            F.array(*(F.sum(F.col("scale") * prob) for prob in joint_probs)).alias(
                "shares"
            )
        )
        .select("word", F.posexplode("shares").alias("topic_id", "n"))
    )
    word_counts = stored(word_counts, "theme-words")
    topic_totals = F.broadcast(
        word_counts.groupBy("topic_id").agg(F.sum("n").alias("total"))
    )
    weight = (F.col("n") / F.col("total")).alias("weight")
    return word_counts.join(topic_totals, "topic_id").select("topic_id", "word", weight)


def _pairwise_sum(terms: Sequence[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow with hundreds of topics."""
    mid = len(terms) // 2
    return _pairwise_sum(terms[:mid]) + _pairwise_sum(terms[mid:]) if mid else terms[0]


def _top_words(weights: DataFrame, n_words: int) -> DataFrame:
    top_words = top_per_key(
        weights, "topic_id", [F.desc("weight"), "word"], n_words, "rank"
    )
    ranked = F.sort_array(F.collect_list(F.struct("rank", "word", "weight")))
    return top_words.groupBy("topic_id").agg(
        ranked["word"].alias("leading_words"), ranked["weight"].alias("word_weights")
    )
