"""Formatters for text reports. Values are not quoted, escaped or rounded."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_word_count(word: Column, count: Column) -> Column:
    """Format a word and its count, e.g. ``king: 311``."""
    return F.concat(word, F.lit(": "), count.cast("string"))


def format_count_word(count: Column, word: Column) -> Column:
    """Format a count followed by its word, e.g. ``311:king``."""
    return F.concat(count.cast("string"), F.lit(":"), word)


def key_label(key: Column, name: Column) -> Column:
    """Format a key and name as a label, e.g. ``UA_30:(Kyiv)``."""
    return F.concat(key, F.lit(":("), name, F.lit(")"))


def format_delimited_row(label: Column, value: Column) -> Column:
    """Format as ``label;5.0``. Very large or small doubles render as ``1.25E7`` or ``1.0E-4``."""
    return F.concat(label, F.lit(";"), value.cast("string"))


def date_text(day: Column) -> Column:
    """Format a date as ISO 8601, e.g. ``2024-01-31``."""
    return day.cast("string")
