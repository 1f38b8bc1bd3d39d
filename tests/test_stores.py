"""Tests for incrementally maintained tables."""

import pyarrow.parquet as pq
import pytest

from tallybrook.jobs.archive import MessageArchive
from tallybrook.jobs.case_history import CaseHistory
from tallybrook.jobs.case_store import CaseStore
from tallybrook.jobs.minute_means import backfill_minute_means
from tallybrook.jobs.quarantine import RecoverableMeans
from tallybrook.jobs.word_store import WordCountStore
from tallybrook.operators import groups
from tallybrook.session import overridden, stored
from tallybrook.sources.versioned import VersionedTable
from tests.building import (
    at,
    make_df,
    january_date,
    message,
    messages,
    proto,
    report,
    make_revision,
)
from tests.comparing import assert_rows
from tests.crashing import crash_after
from tests.measuring import counted_rows


def test_word_count_merge_is_idempotent_and_recovers_from_crash(spark, work):
    files = [("kept", "same"), ("edited", "old same"), ("deleted", "gone")]
    store = WordCountStore(
        work.path("store"), make_df(spark, "file_path STRING, body STRING", files)
    )
    first_batch = [
        (1, "edited", at(5), "loser"),
        *[(2, "edited", at(5), "new same")] * 2,
        (3, "deleted", at(5), None),
        (4, "unknown", at(5), None),
        (5, "added", at(5), "new"),
    ]
    with crash_after(VersionedTable, "patch_latest"):
        store.merge(make_df(spark, "file_updates", first_batch))
    assert_rows(store.read(), [("same", 2), ("old", 1), ("gone", 1)])
    for _ in range(2):
        store.merge(make_df(spark, "file_updates", first_batch))
        assert_rows(store.read(), [("same", 2), ("new", 2)])

    second_batch = [(6, "deleted", at(1), "outdated"), (7, "edited", at(9), "newer")]
    store.merge(make_df(spark, "file_updates", second_batch))
    assert_rows(store.read(), [("same", 1), ("new", 1), ("newer", 1)])


def test_revision_merge_is_order_independent_and_idempotent(spark, work):
    store = CaseStore(spark, work.path("store"))
    initial_rows = [report("A", 1, "1"), report("A", 1, "2"), report("B", 9, "3")]
    store.fill_if_new(
        make_df(spark, "daily_cases", initial_rows + [report("C", None, "4")] * 2)
    )
    newer = [
        make_revision(1, 50, "A", 1, "loser"),
        make_revision(2, 50, "A", 1, " 7"),
        make_revision(3, 50, "B", 9, None, withdrawn=True),
        make_revision(4, 50, "D", 20, None),
    ]
    older = [
        make_revision(5, 10, "A", 1, "stale"),
        make_revision(6, 10, "B", 9, "stale"),
    ]
    null_date_row = ("C", None, "4", None)
    for batch in (newer, older, newer):
        store.merge(make_df(spark, "case_revisions", batch))
        assert_rows(
            store.read().select(
                "location_key", "report_date", "new_confirmed", "revision_id"
            ),
            [
                ("A", january_date(1), " 7", 2),
                ("D", january_date(20), None, 4),
                null_date_row,
                null_date_row,
            ],
        )


@pytest.mark.parametrize("key_bytes", [0, 10**6])
def test_unrevised_reports_are_not_shuffled_and_stay_sorted(
    spark, work, monkeypatch, key_bytes
):
    monkeypatch.setattr(groups, "BROADCAST_KEY_BYTES", key_bytes)
    store = CaseStore(spark, work.path("store"))
    initial_rows = [
        report(f"L{n}", 1 + n % 14, "0", country=f"C{n % 9}") for n in range(3000)
    ]
    store.fill_if_new(make_df(spark, "daily_cases", initial_rows))
    single_reader_no_broadcast_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, single_reader_no_broadcast_conf), counted_rows(
        spark
    ) as row_counts:
        for revision_ids in ((0, 7), (1, 8)):
            revisions = [
                make_revision(n, 10, f"L{n}", 1 + n, "1") for n in revision_ids
            ]
            store.merge(make_df(spark, "case_revisions", revisions).replace("UA", "C4"))
    assert 0 < row_counts["shuffled"] < 100
    assert row_counts["read"] < 5 * len(initial_rows)
    assert_rows(store.read().groupBy("new_confirmed").count(), [("0", 2996), ("1", 4)])
    for path in store.read().inputFiles():
        countries = pq.read_table(path)["country_code"].to_pylist()
        assert countries == sorted(countries)


@pytest.mark.parametrize("key_bytes, filter_words", [(10**6, 1), (0, 1), (0, 2**20)])
def test_merge_preserves_duplicates_and_null_keys_despite_bitmap_false_positives(
    spark, work, monkeypatch, key_bytes, filter_words
):
    monkeypatch.setattr(groups, "BROADCAST_KEY_BYTES", key_bytes)
    monkeypatch.setattr(groups, "FILTER_WORDS", filter_words)
    store = CaseStore(spark, work.path("store"))
    null_key_rows = [report("L0", None, "undated"), report(None, 1, "nowhere")]
    initial_rows = [report(f"L{n}", 1, "old") for n in range(100)] + null_key_rows
    store.fill_if_new(make_df(spark, "daily_cases", initial_rows * 2))
    revisions = [make_revision(n, 10, f"L{n}", 1, "new") for n in range(40)] + [
        make_revision(40, 10, None, 1, "no place"),
        (41, at(10), "L0", None, False, None, None, "no date"),
    ]
    for batch in ([], revisions * 2):
        store.merge(make_df(spark, "case_revisions", batch))
    expected = {
        "old": 120,
        "new": 40,
        "undated": 2,
        "nowhere": 2,
        "no place": 1,
        "no date": 1,
    }
    assert_rows(store.read().groupBy("new_confirmed").count(), expected.items())


def test_merge_is_atomic_when_interrupted_between_writes(spark, work):
    store = CaseStore(spark, work.path("store"))
    store.fill_if_new(
        make_df(spark, "daily_cases", [report("A", 1, "old"), report("B", 1, "kept")])
    )
    revisions_df = make_df(
        spark, "case_revisions", [make_revision(1, 10, "A", 1, "new")]
    )
    with crash_after(VersionedTable, "_write"):
        store.merge(revisions_df)
    assert_rows(store.read().select("new_confirmed"), [("old",), ("kept",)])
    store.merge(revisions_df)
    assert_rows(store.read().select("new_confirmed"), [("new",), ("kept",)])


def test_repeated_merges_do_not_accumulate_small_files(spark, work):
    store = CaseStore(spark, work.path("store"))
    store.fill_if_new(
        make_df(spark, "daily_cases", [report(f"L{n}", 1, "0") for n in range(4)])
    )
    for n in range(3):
        store.merge(
            make_df(spark, "case_revisions", [make_revision(n, 10, f"L{n}", 1, "1")])
        )
        assert len(store.read().inputFiles()) <= 2
    assert_rows(store.read().select("revision_id"), zip([0, 1, 2, None]))


def test_history_inserts_late_revisions_between_existing_versions(spark, work):
    history = CaseHistory(spark, work.path("history"))
    initial_rows = [report("A", 1, "0"), report("A", 1, "0"), report("B", None, "9")]
    history.fill_if_new(make_df(spark, "daily_cases", initial_rows))
    newer = [
        make_revision(5, 30, "A", 1, None, withdrawn=True),
        make_revision(6, 40, "A", 1, "loser"),
    ]
    older = [make_revision(1, 10, "A", 1, "1")] * 2 + [
        make_revision(7, 40, "A", 1, "4")
    ]
    for batch in (newer, [], [*older, make_revision(2, 20, "C", 9, "new")], newer):
        history.merge(make_df(spark, "case_revisions", batch))
    assert_rows(
        history.read().select("new_confirmed", "revision_id", "valid_from", "valid_to"),
        [
            *[("0", None, None, at(10))] * 2,
            ("1", 1, at(10), at(30)),
            ("4", 7, at(40), None),
            ("9", None, None, None),
            ("new", 2, at(20), None),
        ],
    )
    for as_of_seconds, expected in {
        9: ["0", "0", "9"],
        10: ["1", "9"],
        30: ["9", "new"],
    }.items():
        assert_rows(
            history.in_force(at(as_of_seconds)).select("new_confirmed"), zip(expected)
        )


def test_merge_rebalances_single_input_partition_across_write_tasks(spark, work):
    history = CaseHistory(spark, work.path("history"))
    initial_rows = [
        report(f"L{n}", day, str(n)) for n in range(2000) for day in range(1, 57, 7)
    ]
    history.fill_if_new(make_df(spark, "daily_cases", initial_rows))
    weekly_revisions = [
        make_revision(day, 10, "L0", day, "revised") for day in range(1, 57, 7)
    ]
    single_reader_small_partitions_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with overridden(spark, single_reader_small_partitions_conf):
        history.merge(make_df(spark, "case_revisions", weekly_revisions))
    tasks_df = history.read().selectExpr(
        "regexp_extract(input_file_name(), 'part-([0-9]+)') task"
    )
    rows_per_task = [row["count"] for row in tasks_df.groupBy("task").count().collect()]
    assert sum(rows_per_task) == len(initial_rows) + len(weekly_revisions)
    assert max(rows_per_task) < len(initial_rows) / 3


@pytest.mark.parametrize("crashes", [False, True])
def test_replay_counts_each_recovered_message_exactly_once(spark, work, crashes):
    store = RecoverableMeans(spark, work.path("store"))
    # Synthetic non-protobuf payloads.
    unrecoverable = [message(payload, 5) for payload in (b"", b" 7", b"2147483648")]
    first_batch = [
        message(10, 0),
        message(5, 90_000),
        *[message(b"+040", 1)] * 2,
        *unrecoverable,
    ]
    store.add(messages(spark, first_batch), "first")
    if crashes:
        with crash_after(VersionedTable, "replace"):
            store.replay()
    for load_id, rows in (("second", [message(b"-3", 60)]), ("first", first_batch)):
        store.add(messages(spark, rows), load_id)
        store.replay()
    assert_rows(
        store.means(),
        [(at(0), 3, 2, 30.0), (at(60), 1, 1, -3.0), (at(90_000), 1, 0, 5.0)],
    )
    assert_rows(store.quarantined(), unrecoverable)


def test_backfill_overwrites_only_affected_minutes(spark, work):
    table = work.versioned_table("means")
    backfill_minute_means(
        messages(spark, [message(1, 0), message(2, 60), message(3, -1)]), table
    )
    backfill_minute_means(
        messages(spark, [message(8, 61), message(9, 62), message(b"", 0)]), table
    )
    assert_rows(
        table.read(),
        [(at(-60), at(0), 1, 3.0), (at(0), at(60), 1, 1.0), (at(60), at(120), 2, 8.5)],
    )


def test_archive_merges_idempotently_and_replays_by_hour(spark, work):
    archive = MessageArchive(spark, work.path("archive"))
    first_batch = [*[message(1, 100, 10, key="a")] * 2, message(2, 7300, 7250, key="b")]
    second_batch = [
        message(9, 9000, 8000, key="a"),
        message(3, 3700, 3600, key="b", publisher=None),
    ]
    for load_id, rows in [
        ("first", first_batch),
        ("none", []),
        ("second", second_batch),
        ("first", first_batch),
    ]:
        archive.merge(messages(spark, rows), load_id)
    expected_a = ("a", 1, at(10), proto(1), at(100), at(9000), 3)
    expected_b = ("b", None, at(3600), proto(3), at(3700), at(7300), 2)
    assert_rows(archive.read(), [expected_a, expected_b])
    assert_rows(archive.read_hour(at(7200)), [])
    assert len(archive.read_hour(at(3599)).inputFiles()) == 1

    topic = work.topic("again")
    assert archive.replay_hour(at(0), topic) == 1
    assert_rows(topic.read(), first_batch[:1])


@pytest.mark.parametrize("n_archived, n_arriving", [(2000, 20), (20, 2000)])
def test_merge_scans_batch_and_its_ids_and_archive_at_most_twice(
    spark, work, monkeypatch, n_archived, n_arriving
):
    monkeypatch.setattr(groups, "BROADCAST_KEY_BYTES", 1000)
    archive = MessageArchive(spark, work.path("archive"))
    first_batch = [message(n, 10) for n in range(n_archived)] + [message(0, -7200)]
    archive.merge(messages(spark, first_batch), "first")
    second_batch = [message(n, 20) for n in range(n_arriving)] + first_batch[:1]
    batch_df = stored(messages(spark, second_batch), "load")
    with counted_rows(spark) as row_counts:
        archive.merge(batch_df, "second")
    assert (
        n_archived + n_arriving
        < row_counts["read"]
        < 2 * n_archived + 4 * n_arriving + 20
    )
    totals_df = archive.read().selectExpr("count(*)", "sum(n_deliveries)")
    assert_rows(
        totals_df, [(len(first_batch) + n_arriving, len(first_batch) + n_arriving + 1)]
    )


@pytest.mark.parametrize("key_bytes, selective_ids", [(10**6, 100), (0, 100), (0, 0)])
def test_archive_deduplicates_across_hours_and_preserves_rows_with_nulls(
    spark, work, monkeypatch, key_bytes, selective_ids
):
    monkeypatch.setattr(groups, "BROADCAST_KEY_BYTES", key_bytes)
    monkeypatch.setattr("tallybrook.jobs.archive.SELECTIVE_IDS", selective_ids)
    archive = MessageArchive(spark, work.path("archive"))
    rows_with_nulls = [
        (None, 1, b"", at(5), at(6), None),
        ("blank", None, None, None, None, None),
    ]
    first_batch = [
        message(1, 10, key="near"),
        message(2, 7200, key="far"),
        message(3, 7201, key="idle"),
    ]
    second_batch = [
        *[message(8, 20, 10, key="near")] * 2,
        message(9, 9000, 30, key="far"),
    ]
    archive.merge(messages(spark, first_batch + rows_with_nulls), "first")
    archive.merge(
        stored(messages(spark, first_batch), "load").filter("publisher_id = 0"), "none"
    )
    archive.merge(messages(spark, second_batch + rows_with_nulls), "second")
    assert_rows(
        archive.read(),
        [
            ("near", 1, at(10), proto(1), at(10), at(20), 3),
            ("far", 1, at(7200), proto(2), at(7200), at(9000), 2),
            ("idle", 1, at(7201), proto(3), at(7201), at(7201), 1),
            ("blank", None, None, None, None, None, 2),
            *[(None, 1, at(5), b"", at(6), at(6), 1)] * 2,
        ],
    )
