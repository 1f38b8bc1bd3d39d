"""Corpus table schemas, a table reader, and column expressions shared across operators."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.sources.dataset import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def sanitize_utf8(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def word_count() -> Column:
    """Return the number of words in ``text``."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a bucket in ``[0, n_buckets)``, deterministically across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets))


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a large array or map from one literal; ``lit`` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
