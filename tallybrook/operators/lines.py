"""Line-level text statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.functions.text import is_blank, utf16_length
from tallybrook.operators.words import count_words


def with_line_metrics(lines: DataFrame) -> DataFrame:
    """Add the ``length`` of each ``line_text`` and a ``blank`` flag."""
    return lines.withColumns(
        {"length": utf16_length("line_text"), "blank": is_blank("line_text")}
    )


def line_aggregates() -> list[Column]:
    """Build aggregates over :func:`with_line_metrics` output, for ``agg`` or ``observe``."""
    return [
        F.count("*").alias("n_lines"),
        F.count_if("blank").alias("blank_lines"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("total_length"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        F.avg("length").alias("mean_length"),
    ]


def summarize_lines(lines: DataFrame, *by: str) -> DataFrame:
    """Compute line counts, blank line counts and length statistics, overall or per group."""
    return with_line_metrics(lines).groupBy(*by).agg(*line_aggregates())


def profile_files(lines: DataFrame) -> DataFrame:
    """Compute line statistics and word totals for each ``file_path``."""
    word_totals = (
        count_words(lines, by=["file_path"])
        .groupBy("file_path")
        .agg(F.sum("n").alias("n_words"), F.count("*").alias("distinct_words"))
    )
    return (
        summarize_lines(lines, "file_path")
        .drop("total_length")
        .join(word_totals, "file_path", "left")
        .fillna(0, ["n_words", "distinct_words"])
    )
