"""The frequent-words report and the word index."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallybrook.functions.formats import format_word_count
from tallybrook.operators.lines import line_aggregates, with_line_metrics
from tallybrook.operators.vocabulary import build_inverted_index
from tallybrook.operators.words import FREQUENCY_THRESHOLD, count_words, filter_frequent
from tallybrook.session import overridden
from tallybrook.sources.text_files import read_lines, write_lines

log = logging.getLogger(__name__)

# Without this, AQE prunes a stage that produces no words and its observed metrics are lost.
_DISABLE_EMPTY_PROPAGATION_CONF = {
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
}


@dataclass(frozen=True)
class LineMetrics:
    """Input line metrics for a job run. Lengths are in UTF-16 code units."""

    n_lines: int
    blank_lines: int
    total_length: int
    min_length: int | None
    max_length: int | None
    mean_length: float | None


def write_frequent_words(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    threshold: int = FREQUENCY_THRESHOLD,
) -> LineMetrics:
    """Write a ``word: count`` line for each input word that occurs more than ``threshold`` times.

    Line metrics are collected during the word count scan, avoiding a second pass. Like all Spark
    metrics, they may double count lines that are reread after an executor is lost; the report
    itself is exact.
    """
    if not output_path:
        raise ValueError("an output path is required")
    observation = Observation()
    lines = with_line_metrics(read_lines(spark, input_path)).observe(
        observation, *line_aggregates()
    )
    frequent_words = filter_frequent(count_words(lines), threshold)
    with overridden(spark, _DISABLE_EMPTY_PROPAGATION_CONF):
        write_lines(with_count_line(frequent_words), output_path)
    metrics = LineMetrics(**observation.get)
    log.info("counted %s: %s", input_path, metrics)
    return metrics


def with_count_line(counts: DataFrame) -> DataFrame:
    """Add a ``line`` column with the formatted report line for each ``(word, n)`` row."""
    return counts.withColumn("line", format_word_count(F.col("word"), F.col("n")))


def read_word_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a frequent-words report as ``(word, n, line)`` rows."""
    return spark.read.text(path).select(
        F.substring_index("value", ": ", 1).alias("word"),
        F.substring_index("value", ": ", -1).cast("long").alias("n"),
        F.col("value").alias("line"),
    )


def write_word_index(lines: DataFrame, output_path: str) -> None:
    """Write the word-to-file index as Parquet, sorted by word for data skipping on lookups."""
    build_inverted_index(lines).sortWithinPartitions("word").write.parquet(output_path)
