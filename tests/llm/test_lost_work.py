"""Tests that simulate executor loss: tasks fail after producing output and are retried."""

import pytest
from pyspark import TaskContext

from tallybrook.llm.mixing import replicate_docs
from tallybrook.llm.near_duplicates import drop_near_duplicates
from tallybrook.llm.packing import pack_sequences
from tallybrook.llm.queries import plan_standard_mix
from tallybrook.llm.repeats import remove_repeats
from tallybrook.llm.tokens import read_tokenizer
from tests.comparing import assert_rows, collect_rows
from tests.llm.texts import documents, generate_text, replace_words


def mix(docs):
    return replicate_docs(docs, plan_standard_mix(docs))


def pack_with_default_tokenizer(docs):
    return pack_sequences(docs, read_tokenizer())


@pytest.mark.parametrize(
    "operator", [drop_near_duplicates, remove_repeats, mix, pack_with_default_tokenizer]
)
def test_task_retries_do_not_change_results(spark, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("crash for the test")

    texts = [
        replace_words(generate_text(seed % 12, 200), seed, 1) for seed in range(16)
    ]
    docs = documents(spark, texts).selectExpr("*", "string(doc_id % 3) AS source")
    assert_rows(
        operator(docs.mapInArrow(fail_first_attempt, docs.schema)),
        collect_rows(operator(docs)),
    )
