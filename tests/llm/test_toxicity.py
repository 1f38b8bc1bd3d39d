"""Tests for the toxicity classifier. The insults and their misspellings are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallybrook.llm import queries
from tallybrook.llm.corpus import read_corpus
from tallybrook.llm.model_files import load_model, save_model
from tallybrook.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    toxicity_score,
    train_toxicity,
)
from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["blockhead", "nincompoop", "scoundrel"]
TEXTS = [
    f"{generate_text(i, 80)} {'' if i % 5 else INSULTS[i % 3]} {generate_text(-i, i)}"
    for i in range(400)
]


@pytest.fixture(scope="module")
def examples(spark):
    labels = [(i, int(i % 5 == 0)) for i in range(len(TEXTS))]
    labels += [(1, None), (None, 1), (2, 7), (0, 1), (9999, 1), (500, 0)]
    return documents(spark, [*TEXTS, (500, None)]), make_df(
        spark, LABELS_SCHEMA, labels
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def test_unseen_misspellings_score_as_toxic(model):
    clean_text = generate_text("unseen", 60)
    misspellings = ["BLOCKHEADS!", "n1ncompoop", "scoundrell"]
    scores = model.score(
        pa.array([clean_text, *(f"{clean_text} {word}" for word in misspellings)])
    )
    assert scores[0] < 0.1 and all(scores[1:] > 0.5)


def test_edge_case_rows_are_classified_by_text(spark, model):
    long_text = " ".join(TEXTS[1:5] * 1200)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, " ... "),
        (None, "日本語 😀"),
        (4, "a"),
        (4, "a"),
        (5, long_text),
    ]
    toxic_rows = [(None, "you scoundrel"), (6, f"{long_text} blockhead, nincompoop")]
    docs_df = with_conflicting_columns(
        documents(spark, clean_rows + toxic_rows), "score", "toxic"
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_saved_model_filters_a_stream(spark, model, work):
    save_model(spark, model, work.path("model.json"))
    documents(spark, [TEXTS[0], TEXTS[1], None]).write.parquet(work.path("arriving"))
    stream_df = spark.readStream.schema(DOCS_SCHEMA).parquet(work.path("arriving"))
    filtered_df = drop_toxic(stream_df, load_model(spark, work.path("model.json")))
    writer = filtered_df.writeStream.trigger(availableNow=True)
    writer.start(
        work.path("kept"), checkpointLocation=work.path("progress")
    ).awaitTermination()
    assert_rows(spark.read.parquet(work.path("kept")), [(1, TEXTS[1]), (2, None)])


def test_training_is_independent_of_partitioning_and_respects_limits(examples):
    docs_df, labels_df = examples
    config = TrainingConfig(max_examples=200, max_bytes=100_000, embedded_grams=500)
    baseline_model, repartitioned_model = (
        train_toxicity(docs_df.repartition(n), labels_df, config) for n in (1, 5)
    )
    assert len(baseline_model.buckets) == 500
    np.testing.assert_array_equal(
        baseline_model.embeddings, repartitioned_model.embeddings
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(1, 0)]])
def test_model_trained_without_toxic_examples_drops_no_rows(spark, labels):
    docs_df = documents(spark, ["some text", None])
    model = train_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert drop_toxic(docs_df, model).count() == 2
    assert documents(spark, []).select(toxicity_score(spark, model)).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    scores = queries.toxicity_scores(spark, data_dir).collect()
    assert len(scores) == read_corpus(spark, data_dir).count()
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = dict(
        collect_rows(read_corpus(spark, data_dir, "labels").select("doc_id", "toxic"))
    )
    for label, min_recall in ((0, 0.97), (1, 0.8)):
        held_out = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= min_recall


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, work):
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = read_corpus(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(work.path("corpus/labels.parquet"))
    read_corpus(spark, data_dir).write.parquet(work.path("corpus/documents.parquet"))
    baseline_model, flipped_model = (
        queries.toxicity_model(spark, path) for path in (data_dir, work.path("corpus"))
    )
    np.testing.assert_array_equal(baseline_model.embeddings, flipped_model.embeddings)
