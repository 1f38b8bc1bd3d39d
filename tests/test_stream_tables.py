"""Tests for streams that incrementally update tables of word counts or per-location means."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallybrook.session import overridden
from tallybrook.sources.dataset import SCHEMAS
from tallybrook.sources.text_files import stream_lines
from tallybrook.sources.versioned import VersionedTable
from tallybrook.streaming.cases import revised_mean_job
from tallybrook.streaming.words import daily_word_job, frequent_word_job
from tests.building import (
    at,
    append_to_topic,
    make_df,
    january_date,
    report,
    make_revision,
)
from tests.comparing import assert_rows
from tests.crashing import crash_after


def test_frequent_word_counts_include_files_of_any_age(work, tmp_path):
    table = work.versioned_table("words")

    def make_job():
        return frequent_word_job(str(tmp_path), table, work.checkpoint, above=2)

    (tmp_path / "first.txt").write_text("a a a b b c")
    make_job().catch_up()
    assert_rows(table.read(), [("a", 3)])

    (tmp_path / "ancient.txt").write_text("B\nc")
    os.utime(tmp_path / "ancient.txt", (10**6, 10**6))
    with crash_after(VersionedTable, "patch"):
        make_job().catch_up()
    make_job().catch_up()
    assert_rows(table.read(), [("a", 3), ("b", 3)])


def test_one_task_reads_many_small_files(spark, work, tmp_path, monkeypatch):
    for index in range(100):
        (tmp_path / f"{index}.txt").write_text("line")
    # Replace each line with a partition-specific word, so its count is the number of files the task read.
    partition_word = F.repeat(F.lit("a"), F.spark_partition_id() + 1).alias("line_text")
    monkeypatch.setattr(
        "tallybrook.streaming.words.stream_lines",
        lambda *args: stream_lines(*args).select(partition_word),
    )
    table = work.versioned_table("words")
    single_core_conf = {
        "spark.sql.files.openCostInBytes": "4m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with overridden(spark, single_core_conf):
        frequent_word_job(str(tmp_path), table, work.checkpoint, above=0).catch_up()
    assert_rows(table.read(), [("a", 100)])


def test_frequent_word_batch_writes_one_file_per_bucket(work, tmp_path):
    (tmp_path / "words.txt").write_text(
        " ".join("a" * length for length in range(1, 101))
    )
    table = work.versioned_table("words")
    frequent_word_job(str(tmp_path), table, work.checkpoint, above=0).catch_up()
    assert table.read().count() == 100
    assert len(table.read().inputFiles()) == len(table.version().partitions())


def test_late_file_updates_its_daily_counts_exactly_once(work):
    topic = work.topic("files", SCHEMAS["text_files"])
    table = work.versioned_table("counts")
    append_to_topic(topic, ("f", "c", at(86_399), "a A"), ("g", "c", at(86_400), "a"))
    daily_word_job(topic.stream(), table, work.checkpoint).catch_up()
    append_to_topic(topic, ("late", "c", at(0), "a b"), ("empty", "c", at(10**6), ""))
    with crash_after(VersionedTable, "replace"):
        daily_word_job(topic.stream(), table, work.checkpoint).catch_up()
    daily_word_job(topic.stream(), table, work.checkpoint).catch_up()
    assert_rows(
        table.read(),
        [
            (january_date(1), "a", 3, 2),
            (january_date(1), "b", 1, 1),
            (january_date(2), "a", 1, 1),
        ],
    )


def test_small_revision_batch_writes_few_rows_and_no_dataframe_checkpoint(spark, work):
    rows = [report(f"place {n}", day, "1") for n in range(50) for day in range(2, 20)]
    feed = work.topic("feed", SCHEMAS["case_revisions"])
    table = work.versioned_table("means")
    reports_df = make_df(spark, "daily_cases", rows)
    job = revised_mean_job(
        reports_df, feed.stream(), table, work.checkpoint, january_date(1)
    )
    append_to_topic(feed, make_revision(1, 0, "place 7", 2, "19"))

    def list_part_files():
        roots = work.path(""), spark.sparkContext.getCheckpointDir()
        return {
            str(p)
            for root in roots
            for p in Path(root.removeprefix("file:")).rglob("part-*")
        }

    files_before = list_part_files()
    job.catch_up()
    new_files = list_part_files() - files_before
    assert all(path.endswith(".parquet") for path in new_files)
    assert spark.read.parquet(*new_files).count() == 2
    assert_rows(table.read().filter("mean != 1"), [("place 7", 18, 2.0)])


def test_means_handle_out_of_order_revisions_and_advancing_cutoff(spark, work):
    rows = [
        report("A", 2, "1"),
        report("A", 2, "1"),
        report("A", 9, "7"),
        report("B", 5, "3"),
    ]
    reports_df = make_df(spark, "daily_cases", [*rows, report("A", 1, "999")])
    feed = work.topic("feed", SCHEMAS["case_revisions"])
    table = work.versioned_table("means")

    def make_job(cutoff=january_date(1)):
        return revised_mean_job(
            reports_df, feed.stream(), table, work.checkpoint, cutoff
        )

    make_job().catch_up()
    assert_rows(table.read(), [("A", 3, 3.0), ("B", 1, 3.0)])

    withdrawal = make_revision(2, 50, "B", 5, None, withdrawn=True)
    append_to_topic(
        feed,
        make_revision(1, 50, "A", 2, "5"),
        withdrawal,
        make_revision(3, 50, "C", 70, "x"),
    )
    with crash_after(VersionedTable, "patch_latest"):
        make_job().catch_up()
    append_to_topic(
        feed, make_revision(4, 10, "A", 2, "100"), make_revision(5, 10, "B", 5, "100")
    )
    make_job().catch_up()
    assert_rows(table.read(), [("A", 2, 6.0), ("C", 1, 0.0)])

    make_job(cutoff=january_date(2)).catch_up()
    assert_rows(table.read(), [("A", 1, 7.0), ("C", 1, 0.0)])
    with pytest.raises(ValueError, match="cannot move back"):
        make_job()
