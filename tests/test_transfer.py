"""Tests for publishing and consuming messages. The corrupted payloads are synthetic."""

from datetime import UTC, datetime

import pytest

from tallybrook.jobs.loads import LoadReport
from tallybrook.jobs.publishing import publish_numbers
from tallybrook.plans import topics
from tallybrook.sources.dataset import SCHEMAS
from tallybrook.sources.tables import TableAppender
from tallybrook.sources.topics import Topic
from tallybrook.streaming import transfer
from tests.building import at, append_to_topic, make_df, message, proto
from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.crashing import crash_after

OUTBOUND = [(1, 7, at(0), -7), (1, 7, at(0), -7), (2, 7, at(0), None)]


def assert_unique_ids(published_df):
    ids = [
        message_id for (message_id,) in collect_rows(published_df.select("message_id"))
    ]
    assert None not in ids and len(set(ids)) == len(ids)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(topics.proto_publish, topics.PROTO_PAYLOADS_SQL, id="proto"),
        pytest.param(topics.text_publish, topics.TEXT_PAYLOADS_SQL, id="text"),
    ],
)
def test_published_dataset_matches_sql_and_has_unique_ids(
    spark, data_dir, query, statement
):
    published_df = query(spark, data_dir)
    assert_matches_sql(published_df.drop("message_id"), statement, data_dir)
    assert_unique_ids(published_df)


def test_publishing_preserves_existing_messages_and_reports_rejected_rows(spark, work):
    topic = work.topic("numbers")
    quarantine = work.table("refused")
    numbers_df = make_df(spark, "outbound_numbers", OUTBOUND)
    reports = [
        publish_numbers(numbers_df, topic, quarantine, load_id=load_id)
        for load_id in "aba"
    ]
    assert reports == [LoadReport(2, 1), LoadReport(2, 1), LoadReport(None, None)]
    assert_rows(topic.read().select("origin_id", "payload"), [("1", proto(-7))] * 4)
    assert_unique_ids(topic.read())
    assert_rows(quarantine.read(), OUTBOUND[2:] * 2)


def test_publish_job_resumes_without_data_loss_or_duplicates(work):
    source = work.topic("outbound", SCHEMAS["outbound_numbers"])
    topic = work.topic("numbers")
    quarantine = work.table("refused")
    append_to_topic(source, *OUTBOUND)
    with crash_after(Topic, "append"):
        transfer.publish_job(
            source.stream(), topic, quarantine, work.checkpoint
        ).catch_up()
    append_to_topic(source, (3, 7, at(1), 0))
    transfer.publish_job(source.stream(), topic, quarantine, work.checkpoint).catch_up()
    assert_rows(topic.read().select("payload"), [(b"-7",), (b"-7",), (b"0",)])
    assert_unique_ids(topic.read())
    assert_rows(quarantine.read(), OUTBOUND[2:])


def test_subscriptions_track_progress_independently(work):
    topic = work.topic("texts")
    table = work.table("stored")

    def ingest(subscription):
        transfer.text_ingest_job(topic, subscription, table, work.checkpoint).catch_up()
        return table.read().select("message_text")

    append_to_topic(topic, message(b"\xff4", 0))
    assert_rows(ingest("one"), [("\ufffd4",)])
    append_to_topic(topic, message(b"", 1))
    assert_rows(ingest("one"), [("\ufffd4",), ("",)])
    assert_rows(ingest("two"), [("\ufffd4",), ("",)] * 2)
    with pytest.raises(ValueError, match="plain name"):
        ingest("../one")


def test_backdated_file_is_ingested_once(work):
    topic = work.topic("texts")
    table = work.table("stored")
    for payload in (b"new", b"old", b"older"):
        append_to_topic(
            topic, message(payload, 0), days_old=0 if payload == b"new" else 9
        )
        transfer.text_ingest_job(topic, "one", table, work.checkpoint).catch_up()
    assert_rows(table.read().select("message_text"), [("new",), ("old",), ("older",)])


def test_processing_timestamps_use_wall_clock_and_persist_across_restart(work):
    def now():
        return datetime.now(UTC).replace(tzinfo=None)

    topic = work.topic("numbers")
    table = work.table("stamps")
    started_at = now()
    append_to_topic(topic, message(b"", 0, key="first"))
    with crash_after(TableAppender, "append"):
        transfer.processing_time_job(topic, table, work.checkpoint).catch_up()
    restarted_at = now()
    append_to_topic(topic, message(1, 0, key="second"))
    transfer.processing_time_job(topic, table, work.checkpoint).catch_up()
    first_ts, second_ts = (ts for _, _, ts in sorted(collect_rows(table.read())))
    assert started_at < first_ts < restarted_at < second_ts < now()


def test_every_delivery_in_dataset_has_processing_timestamp(spark, data_dir):
    timestamped_df = topics.stamp_processing_time(spark, data_dir).filter(
        "processed_at IS NOT NULL"
    )
    deliveries_sql = "SELECT message_id, published_at FROM number_messages"
    assert_matches_sql(timestamped_df.drop("processed_at"), deliveries_sql, data_dir)


@pytest.mark.parametrize("destination", [Topic, TableAppender])
def test_relay_forwards_or_quarantines_every_message_after_crash(work, destination):
    source = work.topic("texts")
    target = work.topic("protos")
    quarantine = work.table("invalid")
    invalid = [
        message(payload, 0) for payload in (b"", b"7\n", b"\xff7", b"2147483648")
    ]
    append_to_topic(source, message(b"+007", 0, key="a"), *invalid)
    with crash_after(destination, "append"):
        transfer.relay_job(source, target, quarantine, work.checkpoint).catch_up()
    transfer.relay_job(source, target, quarantine, work.checkpoint).catch_up()
    assert_rows(target.read().select("origin_id", "payload"), [("a", b"\x08\x07")])
    assert_rows(quarantine.read(), invalid)
