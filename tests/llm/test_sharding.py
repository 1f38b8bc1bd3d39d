import zlib
from collections import defaultdict

import pytest

from tallybrook.llm import queries
from tallybrook.llm.corpus import read_corpus
from tallybrook.llm.sharding import (
    SLOTS,
    SlotMapStore,
    balance_shards,
    describe_records,
    assign_shards,
    write_shards,
)
from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.texts import documents, generate_text, with_conflicting_columns

TEXTS = [generate_text(seed, 5 + seed % 40) for seed in range(3000)]


@pytest.fixture
def store(spark, work):
    return SlotMapStore(spark, work.path("map"))


def assert_shards_balanced_and_contiguous(
    assignments, n_shards, position_col="position"
):
    rows_by_shard = defaultdict(list)
    for row in assignments:
        rows_by_shard[row.shard].append(row)
    assert sorted(rows_by_shard) == list(range(n_shards))
    shard_sizes = [sum(row.size for row in rows) for rows in rows_by_shard.values()]
    assert max(shard_sizes) - min(shard_sizes) <= max(row.size for row in assignments)
    for rows in rows_by_shard.values():
        assert sorted(row[position_col] for row in rows) == list(range(len(rows)))


def test_query_assigns_every_document_to_a_shard(spark, data_dir):
    texts = collect_rows(
        read_corpus(spark, data_dir).select("doc_id", "text").fillna("")
    )
    assignments = queries.shard_layout(spark, data_dir).collect()
    assert sorted(row[:3] for row in assignments) == sorted(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts
    )
    assert_shards_balanced_and_contiguous(assignments, 24, "slot")


def test_rebalancing_reassigns_few_slots_and_retains_all_versions(spark, store):
    records_df = describe_records(documents(spark, TEXTS))
    initial, rerun, scaled_up, scaled_down = (
        balance_shards(records_df, store, n) for n in (8, 8, 9, 5)
    )
    assert rerun.owners == initial.owners
    assert (
        sum(a != b for a, b in zip(initial.owners, scaled_up.owners))
        < len(initial.owners) / 9
    )
    assert_shards_balanced_and_contiguous(
        assign_shards(records_df, scaled_up).collect(), 9
    )
    assert_shards_balanced_and_contiguous(
        assign_shards(records_df, scaled_down).collect(), 5
    )
    assert (store.load(1), store.load()) == (initial, scaled_down)
    with pytest.raises(FileExistsError):
        store.save(scaled_up)


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark, store):
    records_df = describe_records(
        documents(spark, ["a few"] * 5 + [generate_text("hot", 25)] * 1500 + TEXTS)
    )
    assignments = assign_shards(
        records_df, balance_shards(records_df, store, 12)
    ).collect()
    assert_shards_balanced_and_contiguous(assignments, 12)
    assert len({row.shard for row in assignments if row.doc_id < 5}) == 1


def test_duplicates_sharing_a_slot_with_a_hot_key_stay_colocated(spark, store):
    hot_hash, colliding_hash = -5, SLOTS - 5
    hashes = [colliding_hash] * 20 + [hot_hash] * 1000 + list(range(1980))
    rows = [(doc_id, 10, text_hash) for doc_id, text_hash in enumerate(hashes)]
    records_df = make_df(spark, "doc_id BIGINT, size BIGINT, text_hash BIGINT", rows)
    slot_map = balance_shards(records_df, store, 12)
    assert slot_map.scattered_texts == [hot_hash]
    assignments = assign_shards(records_df, slot_map).collect()
    assert_shards_balanced_and_contiguous(assignments, 12)
    assert (
        len({row.shard for row in assignments if row.text_hash == colliding_hash}) == 1
    )


def test_edge_case_rows_are_written_to_assigned_shards(spark, store, work):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 10**6),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "size", "shard", "lane", "position"
    )
    records_df = describe_records(docs_df)
    slot_map = balance_shards(records_df, store, 3)
    write_shards(docs_df, slot_map, work.path("shards"))
    assignments_df = assign_shards(records_df, slot_map)
    assert assignments_df.select("shard", "position").distinct().count() == len(rows)
    assert sorted(size for (size,) in collect_rows(assignments_df.select("size"))) == [
        8,
        8,
        10,
        13,
        13,
        5000008,
    ]
    written_df = spark.read.parquet(work.path("shards"))
    assert_rows(
        written_df.select("doc_id", "shard"),
        collect_rows(assignments_df.select("doc_id", "shard")),
    )


def test_empty_table(spark, store):
    records_df = describe_records(documents(spark, []))
    slot_map = balance_shards(records_df, store, 4)
    assert set(slot_map.owners) == {0, 1, 2, 3}
    assert assign_shards(records_df, slot_map).isEmpty()
