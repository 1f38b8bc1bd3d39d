import math
import re
from collections import Counter, defaultdict

import pytest

from tallybrook.llm import queries
from tallybrook.llm.corpus import read_corpus
from tallybrook.llm.mixing import plan_copies, source_targets, replicate_docs
from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.texts import with_conflicting_columns

SIZE_SCHEMA = "source STRING, doc_id BIGINT, size BIGINT"
WEIGHT_SCHEMA = "source STRING, weight DOUBLE"
DOC_SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def reference_mix_targets(sizes):
    """Compute the standard mix's targets by allocating the budget one source at a time."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    targets = {}
    remaining_budget = 1.5 * sum(sizes.values())
    for name in sorted(names, key=lambda name: sizes[name] / weights[name]):
        remaining_weight = sum(
            weights[other] for other in names if other not in targets
        )
        targets[name] = min(
            2 * sizes[name], remaining_budget * weights[name] / remaining_weight
        )
        remaining_budget -= targets[name]
    return targets


def targets_at_rate(sizes, rate):
    totals = sizes.groupBy("source").agg({"*": "count", "size": "sum"})
    return totals.selectExpr(
        "source",
        "`count(1)` n_docs",
        "`sum(size)` source_size",
        f"{rate}D * source_size target",
    )


def test_query_meets_targets_within_half_max_document_size(spark, data_dir):
    docs = collect_rows(read_corpus(spark, data_dir).select("doc_id", "text"))
    mix = queries.source_mix(spark, data_dir).collect()
    assert sorted((row.doc_id, row.size) for row in mix) == sorted(
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text in docs
    )
    by_source = defaultdict(list)
    for row in mix:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_mix_targets(sizes).items():
        rows, rate = by_source[source], target / sizes[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(
            math.floor(rate) <= row.copies <= min(2, math.ceil(rate)) for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_deep_tree_plan_meets_targets_and_is_independent_of_partitioning(spark):
    sizes = make_df(
        spark,
        SIZE_SCHEMA,
        [("hot" if i % 3 else None, i, 1 + i % 10) for i in range(900)],
    )
    plans = [
        sorted(
            plan_copies(
                sizes.repartition(n), targets_at_rate(sizes, 1.37), seed, 5
            ).collect(),
            key=repr,
        )
        for n, seed in ((1, 0), (7, 0), (1, 1))
    ]
    assert plans[0] == plans[1] != plans[2]
    assert sorted(row.doc_id for row in plans[0]) == list(range(900))
    for source in ("hot", None):
        rows = [row for row in plans[0] if row.source == source]
        assert abs(sum(row.size * row.copies for row in rows) - rows[0].target) <= 5


def test_sampling_rate_is_independent_of_document_size(spark):
    sizes = make_df(
        spark, SIZE_SCHEMA, [("s", i, (0, 1, 30, 1000)[i % 4]) for i in range(20_000)]
    )
    rates = (
        plan_copies(sizes, targets_at_rate(sizes, 0.3)).groupBy("size").avg("copies")
    )
    assert [rate for _, rate in collect_rows(rates)] == pytest.approx(
        [0.3] * 4, abs=0.025
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = make_df(
        spark,
        SIZE_SCHEMA,
        [("a", 1, 10), ("b", 2, 130), (None, 3, 560), ("unweighed", 4, 50)],
    )
    weights = make_df(
        spark, WEIGHT_SCHEMA, [("a", 1.0), ("b", 1.0), (None, 1.0), ("absent", 9.0)]
    )
    targets = source_targets(sizes, weights, 1.0, 2).select("source", "target")
    assert_rows(targets, [("a", 20.0), ("b", 260.0), (None, 470.0), ("unweighed", 0.0)])
    capped_targets = source_targets(sizes, weights, 9.0, 2).select("source", "target")
    assert_rows(
        capped_targets, [("a", 20.0), ("b", 260.0), (None, 1120.0), ("unweighed", 0.0)]
    )


def test_replicates_edge_case_rows_and_preserves_schema(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z"),
        (2, "a", None),
        (3, "b", ""),
    ]
    rows += [(4, None, "long " * 300_000), (5, None, "long " * 300_000)]
    docs = with_conflicting_columns(
        make_df(spark, DOC_SCHEMA, rows), "copies", "size", "key", "doc", "col"
    )
    mixed = replicate_docs(docs, queries.plan_standard_mix(docs))
    assert mixed.dtypes == docs.dtypes
    copies = Counter(doc_id for (doc_id,) in collect_rows(mixed.select("doc_id")))
    assert sorted((copies.pop(4), copies.pop(5))) == [1, 2]
    assert copies == {1: 4, None: 2, 2: 2}


def test_rounds_copy_counts_per_text_for_null_or_duplicate_ids(spark):
    rows = [(None if i % 2 else 7, "a", f"text number {i}") for i in range(200)]
    docs = make_df(spark, DOC_SCHEMA, rows + rows[:2])
    plan = queries.plan_standard_mix(docs)
    plan_rows = collect_rows(plan.select("size", "target", "copies"))
    assert [row[:2] for row in plan_rows] == [(3, 909.0)] * 202
    copies = Counter(
        text for (text,) in collect_rows(replicate_docs(docs, plan).select("text"))
    )
    assert len(copies) == 200 and copies.total() == sum(row[2] for row in plan_rows)
    assert abs(3 * copies.total() - 909) <= 3


def test_empty_table(spark):
    docs = make_df(spark, DOC_SCHEMA, [])
    assert replicate_docs(docs, queries.plan_standard_mix(docs)).isEmpty()
