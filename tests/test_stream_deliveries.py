from tallybrook.sources.dataset import SCHEMAS
from tallybrook.sources.tables import TableAppender
from tallybrook.sources.topics import Topic
from tallybrook.streaming.deliveries import (
    deduplicated_mean_job,
    late_row_job,
    overdue_job,
)
from tests.building import at, append_to_topic, message
from tests.comparing import assert_rows
from tests.crashing import crash_after


def test_deduplication_keeps_first_delivery_across_restarts_and_crash(work):
    topic = work.topic("numbers")
    table = work.table("means")
    duplicates = [message(10, 5, key="a")] * 50
    append_to_topic(
        topic,
        message(90, 61, key="a"),
        *duplicates,
        message(b"", 6, key="b"),
        message(10, 70)
    )
    with crash_after(Topic, "append"):
        deduplicated_mean_job(topic, table, work.checkpoint).catch_up()
    deduplicated_mean_job(topic, table, work.checkpoint).catch_up()
    assert_rows(table.read(), [(at(0), 1, 10.0)])

    append_to_topic(
        topic, message(20, 80), message(50, 81, key="b"), message(10, 10**7, key="a")
    )
    deduplicated_mean_job(topic, table, work.checkpoint).drain()
    assert_rows(table.read(), [(at(0), 1, 10.0), (at(60), 2, 15.0)])


def test_late_row_detection_uses_watermark_from_previous_runs(work):
    topic = work.topic("numbers")
    table = work.table("late")
    append_to_topic(topic, message(1, 120), message(2, 121, 0), message(b"", 999))
    late_row_job(topic, table, work.checkpoint, 1).catch_up()

    append_to_topic(
        topic,
        *[message(3, 130, 119, key="late")] * 2,
        message(4, 400),
        message(5, 401, 120)
    )
    with crash_after(TableAppender, "append"):
        late_row_job(topic, table, work.checkpoint, 2).catch_up()
    late_row_job(topic, table, work.checkpoint, 2).catch_up()

    append_to_topic(
        topic,
        message(6, 500, 359, key="later"),
        message(7, 501, 360),
        message(b"", 502, 0),
    )
    late_row_job(topic, table, work.checkpoint, 3).catch_up()
    assert_rows(
        table.read(), [*[("late", at(119), 3, 2)] * 2, ("later", at(359), 6, 3)]
    )


def test_overdue_receipts_are_reported_after_delivery_stream_passes_deadline(work):
    receipts = work.topic("receipts", SCHEMAS["publish_receipts"])
    topic = work.topic("texts")
    table = work.table("overdue")

    def make_job():
        return overdue_job(receipts, topic, table, work.checkpoint)

    message_ids = ["just in time", "too late", "too late", None]
    append_to_topic(
        receipts, *[(index, 7, at(0), key) for index, key in enumerate(message_ids)]
    )
    append_to_topic(
        topic, message(b"1", 1, key="long before its receipt"), message(b"1", 600)
    )
    make_job().catch_up()
    assert_rows(table.read(), [])

    append_to_topic(
        topic,
        *[message(b"", 600, key="just in time")] * 3,
        message(b"1", 601, key="too late")
    )
    with crash_after(TableAppender, "append"):
        make_job().catch_up()
    make_job().catch_up()
    overdue_rows = [(1, 7, "too late", at(600)), (2, 7, "too late", at(600))]
    assert_rows(table.read(), overdue_rows)

    append_to_topic(
        receipts,
        (4, 7, at(10**6), "long before its receipt"),
        (5, 7, at(10**6), "lost"),
    )
    make_job().drain()
    assert_rows(table.read(), [*overdue_rows, (5, 7, "lost", at(10**6 + 600))])
