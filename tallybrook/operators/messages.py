"""Encode and decode numeric message payloads in batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.functions.integers import decimal_bytes, parse_int
from tallybrook.functions.protobuf import decode_number, encode_number

# Supported payload encodings: a proto2 message, or decimal digits in UTF-8.
PROTO, TEXT = "proto", "text"
ENCODINGS = (PROTO, TEXT)


def with_number(messages: DataFrame, encoding: str = PROTO) -> DataFrame:
    """Decode each payload into a ``number`` column, which is null if the payload is invalid."""
    _validate_encoding(encoding)
    number = (
        decode_number("payload") if encoding == PROTO else parse_int(F.col("payload"))
    )
    return messages.withColumn("number", number)


def valid_numbers(messages: DataFrame, encoding: str = PROTO) -> DataFrame:
    """Return messages with a valid payload, adding the decoded ``number``."""
    # The explode blocks predicate pushdown, which would otherwise decode every payload twice.
    decoded = with_number(messages, encoding).withColumn(
        "number", F.explode(F.array("number"))
    )
    return decoded.filter(F.col("number").isNotNull())


def invalid_messages(messages: DataFrame, encoding: str = PROTO) -> DataFrame:
    """Return the messages rejected by :func:`valid_numbers`, with their raw payloads."""
    return (
        with_number(messages, encoding).filter(F.col("number").isNull()).drop("number")
    )


def to_messages(
    df: DataFrame, encoding: str, origin: str, published_at: Column | None = None
) -> DataFrame:
    """Build a message with a new ID for each row with a non-null ``number``.

    ``origin`` names the column that identifies the source row. The publish time defaults to now.
    ``received_at`` is left for the topic to set, since publishing may outlast an open window.
    """
    _validate_encoding(encoding)
    payload = (
        encode_number("number") if encoding == PROTO else decimal_bytes(F.col("number"))
    )
    return df.filter(F.col("number").isNotNull()).select(
        F.expr("uuid()").alias("message_id"),
        "publisher_id",
        payload.alias("payload"),
        (F.current_timestamp() if published_at is None else published_at).alias(
            "published_at"
        ),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.col(origin).cast("string").alias("origin_id"),
    )


def with_processing_time(df: DataFrame) -> DataFrame:
    """Add ``processed_at``, the wall-clock processing time.

    In a stream, this is the start time of the row's micro-batch. Spark checkpoints it with the
    batch's offsets, so a batch replayed after a crash gets the same timestamp.
    """
    return df.withColumn("processed_at", F.current_timestamp())


def _validate_encoding(encoding: str) -> None:
    if encoding not in ENCODINGS:
        raise ValueError(f"the encoding must be one of {ENCODINGS}, not {encoding!r}")
