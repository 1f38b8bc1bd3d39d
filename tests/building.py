"""Test data builders. All rows, payloads and corrupted bytes here are synthetic."""

import itertools
import os
import time
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybrook.sources.dataset import SCHEMAS
from tallybrook.sources.topics import MESSAGE_SCHEMA

START = datetime(2024, 1, 1, tzinfo=UTC)
_ids = itertools.count(1)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples; ``schema`` is a DDL string or a dataset table name."""
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_single_column_df(spark, column_ddl, values):
    return make_df(spark, column_ddl, [(value,) for value in values])


def at(seconds):
    return START + timedelta(seconds=seconds)


def january_date(day):
    return date(2024, 1, 1) + timedelta(day - 1)


def varint(value):
    value %= 2**64
    groups = [value >> shift & 127 for shift in range(0, max(value.bit_length(), 1), 7)]
    return bytes([group | 128 for group in groups[:-1]] + groups[-1:])


def proto(value):
    return b"\x08" + varint(value)


def message(content, received, published=None, *, key=None, publisher=1):
    """Build a message row from an integer or raw bytes; times are in seconds after ``START``."""
    payload = content if isinstance(content, bytes) else proto(content)
    published = received if published is None else published
    return (
        key or f"m{next(_ids)}",
        publisher,
        payload,
        at(published),
        at(received),
        None,
    )


def messages(spark, rows):
    return make_df(spark, MESSAGE_SCHEMA, rows)


def append_to_topic(topic, *rows, days_old=0):
    """Append rows as a single file, backdating its modification time by ``days_old`` days."""
    load_id = f"delivery-{next(_ids)}"
    topic.append(make_df(topic.spark, topic.schema, rows).coalesce(1), load_id)
    for path in Path(topic.path.removeprefix("file:"), f"load={load_id}").rglob(
        "*.parquet"
    ):
        os.utime(path, (time.time() - days_old * 86_400,) * 2)


def report(location, day, count, name="North", country="UA"):
    return (
        location,
        None if day is None else january_date(day),
        country,
        name,
        1,
        count,
        None,
        None,
    )


def make_revision(
    revision_number, issued_seconds, location, day, count, withdrawn=False
):
    return (
        revision_number,
        at(issued_seconds),
        location,
        january_date(day),
        withdrawn,
        "UA",
        "North",
        count,
    )
