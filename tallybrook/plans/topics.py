"""Queries that publish to topics and consume from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.jobs.publishing import publish_numbers
from tallybrook.jobs.quarantine import RecoverableMeans
from tallybrook.operators.messages import PROTO, TEXT
from tallybrook.plans.shared_sql import (
    DECODED,
    DELIVERIES,
    TEXT_DELIVERIES,
    TEXT_NUMBERS,
    integer_sql,
    proto_hex_sql,
)
from tallybrook.plans.workspace import Workspace
from tallybrook.sources.dataset import as_topic, read_table
from tallybrook.sources.topics import Topic
from tallybrook.streaming import transfer
from tallybrook.streaming.means import corrected_mean_job
from tallybrook.streaming.runner import StreamJob


def _read_published(topic: Topic) -> DataFrame:
    return topic.read().selectExpr(
        "bigint(origin_id) AS send_id", "hex(payload) AS payload_hex", "message_id"
    )


def _with_hex_payload(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(
        "message_id",
        "publisher_id",
        "hex(payload) AS payload_hex",
        "published_at",
        "received_at",
    )


# Message IDs are random, so these two statements exclude them.
PROTO_PAYLOADS_SQL = f"""
    SELECT send_id, {proto_hex_sql("number")} AS payload_hex
    FROM outbound_numbers WHERE number IS NOT NULL
"""
TEXT_PAYLOADS_SQL = """
    SELECT send_id, hex(number::VARCHAR) AS payload_hex
    FROM outbound_numbers WHERE number IS NOT NULL
"""


def proto_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``outbound_numbers`` to a new topic as protobuf and return its messages."""
    ws = Workspace(spark, "proto_publish")
    numbers = read_table(spark, data_dir, "outbound_numbers")
    topic = ws.topic("numbers")
    publish_numbers(numbers, topic, ws.table("refused"), PROTO)
    return _read_published(topic)


def text_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``outbound_numbers`` to a new topic as text and return its messages."""
    ws = Workspace(spark, "text_publish")
    numbers = as_topic(spark, data_dir, "outbound_numbers").stream()
    topic = ws.topic("numbers")
    transfer.publish_job(
        numbers, topic, ws.table("refused"), ws.checkpoint, TEXT
    ).drain()
    return _read_published(topic)


STREAMED_DELIVERIES_SQL = f"""
    SELECT message_id, publisher_id, hex(payload) AS payload_hex, published_at, received_at
    FROM {DELIVERIES}
"""


def topic_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every delivery from the protobuf topic into a table and return its rows."""
    ws = Workspace(spark, "topic_stream_source")
    messages = as_topic(spark, data_dir, "number_messages").stream()
    table = ws.table("copy")
    StreamJob(ws.checkpoint, [transfer.table_stage("copy", messages, table)]).drain()
    return _with_hex_payload(table.read())


INVALID_DELIVERIES_SQL = f"""
    SELECT message_id, publisher_id, hex(payload) AS payload_hex, published_at, received_at
    FROM {DECODED} WHERE number IS NULL
"""


def invalid_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries quarantined by the per-minute job, with their raw payloads in hex."""
    ws = Workspace(spark, "invalid_payload_quarantine")
    topic = as_topic(spark, data_dir, "number_messages")
    table = ws.table("quarantine")
    StreamJob(ws.checkpoint, [transfer.quarantine_stage(topic, PROTO, table)]).drain()
    return _with_hex_payload(table.read())


RECOVERED_MEANS_SQL = f"""
    SELECT date_trunc('minute', received_at) AS window_start, count(*) AS n,
           count(*) - count(number) AS n_recovered, avg(found) AS mean
    FROM (SELECT *, coalesce(number, {integer_sql("payload::VARCHAR")}) AS found FROM {DECODED})
    WHERE found IS NOT NULL GROUP BY ALL
"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored per-minute means after replaying quarantined text-encoded numbers."""
    store = RecoverableMeans(spark, Workspace(spark, "quarantine_replay").path("store"))
    store.add(read_table(spark, data_dir, "number_messages"), "all")
    store.replay()
    return store.means()


# Matches one hex-encoded UTF-8 byte sequence, complete or truncated.
_UTF8_SEQUENCE = (
    "(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?"
    "|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|.."
)
MESSAGE_TEXTS_SQL = f"""
    SELECT message_id, published_at, received_at,
           coalesce(array_to_string([coalesce(try(decode(unhex(bytes))), chr(65533))
               FOR bytes IN regexp_extract_all(hex(payload), '{_UTF8_SEQUENCE}')], ''), '')
               AS message_text
    FROM {TEXT_DELIVERIES}
"""


def text_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one subscription of the text topic into a table and return its rows."""
    ws = Workspace(spark, "text_message_ingest")
    topic = as_topic(spark, data_dir, "text_messages")
    table = ws.table("texts")
    transfer.text_ingest_job(topic, "ingest", table, ws.checkpoint).drain()
    return table.read()


def stamp_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivery from the protobuf topic with its processing timestamp."""
    ws = Workspace(spark, "stamp_processing_time")
    topic = as_topic(spark, data_dir, "number_messages")
    table = ws.table("stamps")
    transfer.processing_time_job(topic, table, ws.checkpoint).drain()
    return table.read()


RELAYED_PAYLOADS_SQL = f"""
    SELECT message_id AS source_message_id, {proto_hex_sql("number")} AS payload_hex
    FROM {TEXT_NUMBERS}
"""


def text_to_proto_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay numbers from the text topic to a protobuf topic and return the relayed messages."""
    ws = Workspace(spark, "text_to_proto_relay")
    source = as_topic(spark, data_dir, "text_messages")
    target = ws.topic("numbers")
    transfer.relay_job(source, target, ws.table("quarantine"), ws.checkpoint).drain()
    return target.read().selectExpr(
        "origin_id AS source_message_id", "hex(payload) AS payload_hex"
    )


OUTBOUND_MEANS_SQL = """
    SELECT date_trunc('minute', make_timestamp(epoch_us(created_at))) AS window_start,
           count(*) AS n, avg(number) AS mean
    FROM outbound_numbers WHERE number IS NOT NULL GROUP BY ALL
"""


def publish_to_minute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run producer and consumer end to end: publish numbers, then compute per-minute means."""
    ws = Workspace(spark, "publish_to_minute_mean")
    topic = ws.topic("numbers")
    table = ws.versioned_table("means")
    numbers = read_table(spark, data_dir, "outbound_numbers")
    publish_numbers(
        numbers, topic, ws.table("refused"), published_at=F.col("created_at")
    )
    corrected_mean_job(topic, table, ws.checkpoint).drain()
    return table.read().drop("window_end")
