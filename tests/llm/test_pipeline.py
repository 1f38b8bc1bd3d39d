"""Tests for the corpus pipeline. The documents defined here, including insults, are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallybrook.llm.corpus import SCHEMAS, read_corpus
from tallybrook.llm.tokens import read_tokenizer
from tallybrook.session import stored
from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.texts import (
    documents,
    generate_text,
    replace_words,
    with_conflicting_columns,
)


def test_each_stage_removes_targeted_content_and_preserves_clean_docs(spark, data_dir):
    original = generate_text(1, 300)
    passage = generate_text(2, 60)
    prefix = generate_text(5, 40)
    suffix = generate_text(6, 40)
    clean = {i: generate_text(i, 100) for i in range(10, 30)} | {8: None, 9: ""}
    dirty = {
        1: f"{generate_text(3, 50)} you pathetic idiot, you worthless moron {generate_text(4, 50)}",
        2: original,
        3: original,
        4: replace_words(original, 1, 3),
        5: f"{prefix} {passage} the end",
        6: f"an opening,{passage};{suffix}",
    }
    rows = [
        (i, text, None, "s", text and len(text) or 0)
        for i, text in (clean | dirty).items()
    ]
    docs = make_df(spark, SCHEMAS["documents"], rows)
    docs = with_conflicting_columns(docs, "kept", "spans", "copies")

    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes
        outputs[name] = collect_rows(docs.select("doc_id", "text"))

    assert dict(outputs["toxicity"]) == clean | {i: dirty[i] for i in (2, 3, 4, 5, 6)}
    assert dict(outputs["near_dedup"]) == clean | {i: dirty[i] for i in (2, 5, 6)}
    deduplicated = clean | {
        2: original,
        5: f"{prefix}  the end",
        6: f"an opening,;{suffix}",
    }
    assert dict(outputs["suffix_dedup"]) == dict(outputs["mixing"]) == deduplicated
    assert len(deduplicated) < len(outputs["mixing"]) < 2 * len(deduplicated)
    assert docs.filter("n_chars != length(text)").isEmpty()

    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected_ids = [
        i
        for _, text in outputs["mixing"]
        for i in [*tokenizer.encode(text or "").ids, 0]
    ]
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    packed_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    assert sorted(packed_ids.tolist()) == sorted(expected_ids)


def test_end_to_end_run_produces_unpadded_sequences(spark, data_dir):
    sequences = corpus_pipeline.run(spark, data_dir)
    assert sequences.filter(
        "bit_count(length) != 1 OR 4 * length != length(ids)"
    ).isEmpty()
    assert sequences.count() == sequences.select("sequence_id").distinct().count()
    n_docs = read_corpus(spark, data_dir).count()
    assert 0.5 * n_docs < sequences.select("doc_id").distinct().count() < 0.9 * n_docs


def test_failed_run_resumes_after_last_completed_stage(spark, work, monkeypatch):
    corpus_dir = work.path("corpus")
    checkpoint_dir = work.path("progress")
    calls = []
    documents(spark, ["a", "b", "c", "d"]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )

    def make_filter_stage(name, condition):
        def stage(spark, docs, sf_dir):
            calls.append(name)
            return docs.filter(condition)

        return name, stage

    def run_pipeline(second_condition):
        stages = [
            make_filter_stage("first", "doc_id > 0"),
            make_filter_stage("second", second_condition),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, corpus_dir, checkpoint_dir)

    with pytest.raises(Exception, match="crash for the test"):
        run_pipeline("assert_true(doc_id < 3, 'crash for the test') IS NULL")
    assert_rows(
        run_pipeline("doc_id < 3").select("doc_id", "text"), [(1, "b"), (2, "c")]
    )
    assert calls == ["first", "second", "second"]
    with pytest.raises(ValueError, match="holds the progress of"):
        corpus_pipeline.run(spark, work.path("another"), checkpoint_dir)


def test_empty_corpus(spark, work):
    for name in ("documents", "labels"):
        make_df(spark, SCHEMAS[name], []).write.parquet(
            work.path(f"corpus/{name}.parquet")
        )
    assert corpus_pipeline.run(spark, work.path("corpus")).isEmpty()
