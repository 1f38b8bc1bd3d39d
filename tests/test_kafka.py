"""Tests for converting between messages and Kafka records. No broker is required."""

from pyspark.sql import functions as F

from tallybrook.sources.kafka import (
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.building import at, make_df, messages
from tests.comparing import assert_rows

KAFKA_RECORD_SCHEMA = (
    "value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)


def test_messages_round_trip_through_kafka_records(spark):
    sent = [
        ("a", 7, b"\x08\x01", at(1.000001), at(9), "12"),
        ("b", None, b"", at(2), at(9), None),
    ]
    broker_cols = {"partition": F.lit(0), "offset": F.lit(0), "timestamp": F.lit(at(9))}
    assert_rows(
        from_kafka_records(
            to_kafka_records(messages(spark, sent)).withColumns(broker_cols)
        ),
        sent,
    )


def test_records_without_headers_use_partition_and_offset_as_id(spark):
    records_df = make_df(spark, KAFKA_RECORD_SCHEMA, [(None, 3, 41, at(5), None)])
    assert_rows(
        from_kafka_records(records_df), [("3-41", None, b"", at(5), at(5), None)]
    )


def test_open_topic_selects_implementation_by_uri_scheme(spark):
    # The hostname is a placeholder.
    assert isinstance(
        open_topic(spark, "kafka://broker.invalid:9092/numbers"), KafkaTopic
    )
    assert not isinstance(open_topic(spark, "/topics/numbers"), KafkaTopic)
