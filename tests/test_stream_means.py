"""Tests for windowed streams, fed incrementally and restarted from their checkpoint after each load."""

import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallybrook.functions.times import MINUTE
from tallybrook.jobs.publishing import publish_numbers
from tallybrook.session import overridden
from tallybrook.sources.tables import TableAppender
from tallybrook.sources.topics import Topic
from tallybrook.sources.versioned import VersionedTable
from tallybrook.streaming import means, monitors
from tallybrook.streaming.clocks import DrainClock
from tests.building import at, make_single_column_df, append_to_topic, make_df, message
from tests.comparing import assert_rows
from tests.crashing import crash_after


def test_each_minute_window_is_appended_once_after_closing(work):
    topic = work.topic("numbers")
    table = work.table("means")
    quarantine = work.table("invalid")

    def make_job():
        return means.minute_mean_job(topic, table, quarantine, work.checkpoint)

    # Synthetic truncated payload. Its timestamp must not close any window.
    invalid = message(b"\x08\x80", 70)
    append_to_topic(topic, message(10, 0), message(20, 59.999), invalid)
    make_job().catch_up()
    assert_rows(table.read(), [])

    append_to_topic(topic, message(30, 60), message(50, 100))
    make_job().catch_up()
    assert_rows(table.read(), [(15.0,)])

    append_to_topic(topic, message(10, 70), message(99, 30), message(7, 185))
    for _ in range(2):
        make_job().drain()
        assert_rows(table.read(), [(15.0,), (30.0,), (7.0,)])

    append_to_topic(topic, message(1, 240))
    make_job().drain()
    assert_rows(table.read(), [(15.0,), (30.0,), (7.0,), (1.0,)])
    assert_rows(quarantine.read(), [invalid])


def test_crash_after_write_adds_no_duplicates_and_keeps_batch_rows_visible(spark, work):
    topic = work.topic("numbers")
    table = work.table("means")
    make_single_column_df(spark, "mean DOUBLE", [0.5]).write.saveAsTable(
        table.name, path=table.location
    )
    append_to_topic(topic, message(4, 0), message(4, 60))

    def make_job():
        return means.window_mean_job(topic, table, work.checkpoint, columns=["mean"])

    with crash_after(TableAppender, "append"):
        make_job().drain()
    make_job().drain()
    for result_df in (table.read(), spark.newSession().read.parquet(table.location)):
        assert_rows(result_df, [(0.5,), (4.0,), (4.0,)])
    assert_rows(means.read_open_windows(spark, work.checkpoint), [])


def test_small_micro_batches_produce_same_sliding_windows(work):
    topic = work.topic("numbers")
    table = work.table("means")
    for batch in ([message(1, 0), message(2, 10)], [message(6, 60)]):
        append_to_topic(topic, *batch)
    throttled_topic = replace(topic, files_per_batch=1)
    means.window_mean_job(
        throttled_topic, table, work.checkpoint, length=2 * MINUTE, every=MINUTE
    ).drain()
    assert_rows(
        table.read(),
        [
            (at(-60), at(60), 2, 1.5),
            (at(0), at(120), 3, 3.0),
            (at(60), at(180), 1, 6.0),
        ],
    )


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_out_of_order_backlog_loses_no_rows_across_steps_and_restarts(
    work, files_per_batch
):
    topic = replace(work.topic("numbers"), files_per_batch=files_per_batch)
    minute_table = work.table("plain")
    backlog_table = work.table("bounded")

    def make_jobs():
        yield means.minute_mean_job(
            topic, minute_table, work.table("invalid"), work.path("one")
        )
        yield means.backlog_job(topic, backlog_table, work.path("other"))

    for minute in range(4):
        append_to_topic(
            topic, message(minute, 60 * minute), message(10, 30), days_old=10 * minute
        )
    for job in make_jobs():
        job.take_steps(1)
    assert minute_table.read().isEmpty() and backlog_table.read().isEmpty()
    for method, expected in (
        ("catch_up", [8.0, 1.0, 2.0]),
        ("drain", [8.0, 1.0, 2.0, 3.0]),
    ):
        assert [getattr(job, method)() for job in make_jobs()] == [0, 0]
        assert_rows(minute_table.read(), zip(expected))
        assert_rows(
            backlog_table.read().filter("steps_done > 0").select("mean"), zip(expected)
        )


def test_resumed_drain_does_not_reread_consumed_files(work):
    topic = work.topic("numbers")
    minute_table = work.table("plain")
    window_table = work.table("bounded")

    def make_jobs():
        yield means.minute_mean_job(
            topic, minute_table, work.table("invalid"), work.path("one")
        )
        yield means.window_mean_job(
            topic, window_table, work.path("other"), columns=["mean"]
        )

    append_to_topic(topic, message(1, 0), message(2, 600))
    for job in make_jobs():
        job.catch_up()
    for path in Path(topic.path.removeprefix("file:")).rglob("*.parquet"):
        path.write_bytes(b"corrupted for the test")
    for job in make_jobs():
        job.drain()
    assert_rows(minute_table.read().union(window_table.read()), [(1.0,), (2.0,)] * 2)


def test_drain_closes_windows_when_previous_run_did_not_save_progress(
    work, monkeypatch
):
    topic = work.topic("numbers")
    table = work.table("means")

    def make_job():
        return means.window_mean_job(topic, table, work.checkpoint, columns=["mean"])

    append_to_topic(topic, message(1, 0))
    make_job().catch_up()
    append_to_topic(topic, message(2, 600))
    with monkeypatch.context() as patch:
        patch.setattr(DrainClock, "save_progress", lambda *_: True)
        make_job().catch_up()
    make_job().drain()
    assert_rows(table.read(), [(1.0,), (2.0,)])


def test_messages_from_slow_publisher_are_not_dropped_as_late(spark, work, monkeypatch):
    topic = work.topic("numbers")
    table = work.table("means")
    quarantine = work.table("refused")
    original_save = DataFrameWriter.save

    def publish(count):
        publish_numbers(
            make_df(spark, "outbound_numbers", [(1, 1, at(0), 5)] * count),
            topic,
            quarantine,
        )

    def make_job():
        return means.window_mean_job(
            topic, table, work.checkpoint, length=MINUTE / 6000
        )

    def save_with_concurrent_publish(*args, **kwargs):
        original_save(*args, **kwargs)
        monkeypatch.undo()
        publish(1)
        make_job().catch_up()

    monkeypatch.setattr(DataFrameWriter, "save", save_with_concurrent_publish)
    publish(1000)
    assert make_job().drain() == 0
    assert_rows(table.read().select("n"), [(1,), (1000,)])


def test_dropped_rows_are_reported(work, caplog):
    topic = work.topic("numbers")
    table = work.table("means")
    dropped_counts = []
    for second in (600, 0):
        append_to_topic(topic, message(1, second))
        dropped_counts.append(
            means.window_mean_job(topic, table, work.checkpoint).catch_up()
        )
    assert dropped_counts == [0, 1]
    assert "dropped 1 rows as late" in caplog.text


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            monitors.publisher_mean_job,
            [
                (1, at(0), 1, 1.0, 1, 1),
                (1, at(60), 2, 3.0, 2, 4),
                (None, at(60), 1, 9.0, 9, 9),
            ],
        ),
        (monitors.distinct_estimate_job, [(at(0), 1, 1, 1), (at(60), 3, 2, 1)]),
    ],
)
def test_monitor_resumes_mid_window(work, job, expected):
    topic = work.topic("numbers")
    table = work.table("minutes")
    append_to_topic(topic, message(1, 0), message(2, 60, key="twice"))
    with crash_after(TableAppender, "append"):
        job(topic, table, work.checkpoint).catch_up()
    append_to_topic(topic, message(4, 61, key="twice"), message(9, 62, publisher=None))
    job(topic, table, work.checkpoint).drain()
    assert_rows(table.read(), expected)


def test_allowed_lateness_keeps_a_window_open(work):
    topic = work.topic("numbers")
    table = work.table("means")
    for batch in (
        [message(1, 0), message(1, 119)],
        [message(3, 121, 30), message(1, 122, 120)],
    ):
        append_to_topic(topic, *batch)
        options = {"time": "published_at", "lateness": MINUTE}
        means.window_mean_job(topic, table, work.checkpoint, **options).catch_up()
    assert_rows(table.read(), [(at(0), at(60), 2, 2.0)])


def test_live_job_closes_window_while_topic_is_idle(work):
    topic = work.topic("numbers")
    table = work.table("means")
    window_duration = timedelta(seconds=2)
    quarantine = work.table("invalid")
    invalid = [message(b"", 0)] * 2
    job = means.live_mean_job(
        topic, table, quarantine, work.checkpoint, window_duration
    )
    queries = job.start(every=timedelta(seconds=0.5))
    time.sleep(1)
    append_to_topic(topic, message(10, 0), message(15, 1), message(20, 9999), *invalid)
    means.stop_after_open_window(queries, window_duration)
    assert_rows(table.read(), [(15.0,)])
    assert_rows(quarantine.read(), invalid)
    sources = [
        source.description for query in queries for source in query.lastProgress.sources
    ]
    assert sum(topic.path in source for source in sources) == 1
    assert not any(query.isActive for query in queries)


def test_late_messages_update_their_window_and_replay_is_idempotent(work):
    topic = work.topic("numbers")
    table = work.versioned_table("means")
    append_to_topic(topic, message(1, 0), message(5, 90_000))
    means.corrected_mean_job(topic, table, work.checkpoint).catch_up()
    append_to_topic(topic, message(2, 99_000, published=59))
    with crash_after(VersionedTable, "upsert"):
        means.corrected_mean_job(topic, table, work.checkpoint).catch_up()
    means.corrected_mean_job(topic, table, work.checkpoint).catch_up()
    assert_rows(
        table.read().drop("window_end"), [(at(0), 2, 1.5), (at(90_000), 1, 5.0)]
    )


def test_restart_at_gap_boundary_does_not_split_session(work):
    topic = work.topic("numbers")
    table = work.table("sessions")
    append_to_topic(
        topic, message(1, 0), message(7, 60, publisher=2), message(9, 5, publisher=None)
    )
    monitors.session_job(topic, table, work.checkpoint).catch_up()
    append_to_topic(topic, message(2, 60), message(3, 120), message(4, 180.000001))
    monitors.session_job(topic, table, work.checkpoint).drain()
    assert_rows(
        table.read(),
        [
            (1, at(0), at(120), 3, 2.0),
            (1, at(180.000001), at(180.000001), 1, 4.0),
            (2, at(60), at(60), 1, 7.0),
        ],
    )


def test_session_job_reads_backlog_in_small_partitions(spark, work, monkeypatch):
    topic = work.topic("numbers")
    table = work.table("sessions")
    original_stream = Topic.stream
    for second in range(6):
        append_to_topic(topic, message(1, second))
    # Use the partition ID as the publisher ID, so each session counts the rows read by one task.
    partition_id = F.spark_partition_id().cast("long")
    monkeypatch.setattr(
        Topic,
        "stream",
        lambda self: original_stream(self).withColumn("publisher_id", partition_id),
    )
    large_files_single_core_conf = {
        "spark.sql.files.openCostInBytes": "10m",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with overridden(spark, large_files_single_core_conf):
        monitors.session_job(topic, table, work.checkpoint).drain()
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "128m"
    assert_rows(table.read().select("n"), [(2,)] * 3)


def test_window_is_compared_only_after_both_topics_pass_its_end(work):
    proto_topic = work.topic("protos")
    text_topic = work.topic("texts")
    table = work.table("minutes")

    def make_job():
        return monitors.comparison_job(proto_topic, text_topic, table, work.checkpoint)

    append_to_topic(proto_topic, message(1, 0), message(2, 600))
    append_to_topic(text_topic, message(b"10", 0))
    make_job().catch_up()
    assert_rows(table.read(), [])

    append_to_topic(
        text_topic, message(b"+20", 30), message(b" 5", 40), message(b"7", 60)
    )
    make_job().catch_up()
    assert_rows(table.read(), [(at(0), 1, 1.0, 2, 15.0)])

    make_job().drain()
    assert_rows(
        table.read(),
        [
            (at(0), 1, 1.0, 2, 15.0),
            (at(60), 0, None, 1, 7.0),
            (at(600), 1, 2.0, 0, None),
        ],
    )


def test_alert_is_emitted_once_after_window_closes(work):
    topic = work.topic("numbers")
    table = work.table("alerts")
    append_to_topic(topic, *[message(99, 1)] * 10)
    monitors.alert_job(topic, table, work.checkpoint).catch_up()
    append_to_topic(topic, *[message(0, 2)] * 10, *[message(0, 60)] * 10)
    for _ in range(2):
        monitors.alert_job(topic, table, work.checkpoint).drain()
        assert_rows(table.read(), [(at(60), 10, 0.0, -49.5 / 83.325**0.5)])
