"""Streaming jobs that publish, ingest and relay topic messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybrook.functions.text import decode_utf8
from tallybrook.jobs.loads import load_records
from tallybrook.operators.messages import (
    PROTO,
    TEXT,
    invalid_messages,
    to_messages,
    with_number,
    with_processing_time,
)
from tallybrook.session import cached
from tallybrook.sources.tables import Table
from tallybrook.sources.topics import Topic
from tallybrook.streaming.runner import BatchId, Stage, StreamJob, make_append_writer


def table_stage(name: str, df: DataFrame, table: Table) -> Stage:
    """Build a stage that appends a stream unchanged to a table, using the stream's schema."""
    return Stage(name, df, make_append_writer(table.appender(df.schema)))


def quarantine_stage(topic: Topic, encoding: str, quarantine: Table) -> Stage:
    """Build a stage that quarantines a topic's invalid messages with their raw payloads."""
    return table_stage(
        "quarantine", invalid_messages(topic.stream(), encoding), quarantine
    )


def load_job(
    records: DataFrame,
    schema_json: str,
    table: Table,
    quarantine: Table,
    checkpoint: str,
) -> StreamJob:
    """Apply :func:`load_records` to each batch of a stream, exactly once."""

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        load_records(batch_df, schema_json, table, quarantine, str(batch_id))

    return StreamJob(checkpoint, [Stage("records", records, write_batch)])


def text_ingest_job(
    topic: Topic, subscription: str, table: Table, checkpoint_root: str
) -> StreamJob:
    """Ingest every delivery from a topic, with its payload decoded as UTF-8 text.

    Each subscription has its own checkpoint directory under ``checkpoint_root``. The checkpoint
    commit acts as the acknowledgement and happens only after the batch has been written.
    """
    if subscription in ("", ".", "..") or "/" in subscription:
        raise ValueError(f"a subscription needs a plain name, not {subscription!r}")
    decoded_df = topic.stream().select(
        "message_id",
        "published_at",
        "received_at",
        decode_utf8(F.col("payload")).alias("message_text"),
    )
    return StreamJob(
        f"{checkpoint_root}/{subscription}", [table_stage("texts", decoded_df, table)]
    )


def processing_time_job(topic: Topic, table: Table, checkpoint: str) -> StreamJob:
    """Record the processing time of each delivery."""
    timestamped_df = with_processing_time(
        topic.stream().select("message_id", "published_at")
    )
    return StreamJob(checkpoint, [table_stage("stamps", timestamped_df, table)])


def publish_job(
    numbers: DataFrame,
    topic: Topic,
    quarantine: Table,
    checkpoint: str,
    encoding: str = TEXT,
) -> StreamJob:
    """Publish a stream of ``(send_id, publisher_id, number)``, one message per row.

    Rows with a null ``number`` cannot be published and go to ``quarantine``.
    """
    messages = to_messages(numbers, encoding, origin="send_id")
    stages = [
        Stage("messages", messages, make_append_writer(topic.create())),
        table_stage("refused", numbers.filter(F.col("number").isNull()), quarantine),
    ]
    return StreamJob(checkpoint, stages)


def relay_job(
    source: Topic, target: Topic, quarantine: Table, checkpoint: str
) -> StreamJob:
    """Republish a text topic's numbers as protobuf messages and quarantine invalid messages.

    Each message is read and parsed once for both sinks.
    """
    deliveries = source.stream()
    publish = make_append_writer(target.create())
    write_quarantine = make_append_writer(quarantine.appender(deliveries.schema))

    def route_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df) as parsed_df:
            publish(to_messages(parsed_df, PROTO, origin="message_id"), batch_id)
            write_quarantine(parsed_df.filter("number IS NULL"), batch_id)

    return StreamJob(
        checkpoint, [Stage("messages", with_number(deliveries, TEXT), route_batch)]
    )
