"""Line-level queries over ``text_lines``."""

from pyspark.sql import Column, DataFrame, SparkSession

from tallybrook.functions import text
from tallybrook.operators import estimates, rows
from tallybrook.operators.lines import with_line_metrics, profile_files, summarize_lines
from tallybrook.plans.shared_sql import LINE_WORDS, MEASURED_LINES
from tallybrook.sources.dataset import read_table

LENGTH_PERCENTILES = (25, 50, 75, 90, 99)


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


LINE_LENGTHS_SQL = f"SELECT line_id, length FROM {MEASURED_LINES}"


def line_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each line in UTF-16 code units."""
    return with_line_metrics(_read_lines(spark, data_dir)).select("line_id", "length")


BLANK_FLAGS_SQL = f"SELECT line_id, blank FROM {MEASURED_LINES}"


def is_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each line is blank."""
    return with_line_metrics(_read_lines(spark, data_dir)).select("line_id", "blank")


LINE_METRICS_SQL = f"""
    SELECT count(*) AS n_lines, count(*) FILTER (blank) AS blank_lines,
           coalesce(sum(length), 0)::BIGINT AS total_length, min(length) AS min_length,
           max(length) AS max_length, avg(length) AS mean_length
    FROM {MEASURED_LINES}
"""


def line_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table-wide blank line count and line length statistics as a single row."""
    return summarize_lines(_read_lines(spark, data_dir))


BLANK_LINES_SQL = f"""
    SELECT collection_name, count(*) AS n_lines, count(*) FILTER (blank) AS blank_lines
    FROM {MEASURED_LINES} GROUP BY ALL
"""


def blank_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and blank lines per collection."""
    summary_df = summarize_lines(_read_lines(spark, data_dir), "collection_name")
    return summary_df.select("collection_name", "n_lines", "blank_lines")


LENGTH_DISTRIBUTION_SQL = f"""
    SELECT collection_name, count(*) AS n_lines, sum(length)::BIGINT AS total_length,
           min(length) AS min_length, max(length) AS max_length, avg(length) AS mean_length
    FROM {MEASURED_LINES} GROUP BY ALL
"""


def line_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, min, max and mean of line lengths per collection."""
    return summarize_lines(_read_lines(spark, data_dir), "collection_name").drop(
        "blank_lines"
    )


def line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of line length per collection."""
    metrics_df = with_line_metrics(_read_lines(spark, data_dir))
    return estimates.estimate_percentiles(
        metrics_df, "collection_name", "length", LENGTH_PERCENTILES
    )


FILE_PROFILES_SQL = f"""
    SELECT lines.*, coalesce(n_words, 0) AS n_words, coalesce(distinct_words, 0) AS distinct_words
    FROM (SELECT file_path, count(*) AS n_lines, count(*) FILTER (blank) AS blank_lines,
                 min(length) AS min_length, max(length) AS max_length, avg(length) AS mean_length
          FROM {MEASURED_LINES} GROUP BY ALL) lines
    LEFT JOIN (SELECT file_path, count(*) AS n_words, count(DISTINCT word) AS distinct_words
               FROM {LINE_WORDS} GROUP BY ALL) USING (file_path)
"""


def file_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile line and word counts per file to detect empty, unwrapped or oversized inputs."""
    return profile_files(_read_lines(spark, data_dir))


WORDLESS_LINES_SQL = rf"""
    SELECT line_id, file_path, line_text FROM {MEASURED_LINES}
    WHERE NOT blank AND NOT regexp_matches(line_text, '\p{{L}}')
"""


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a custom predicate to select non-blank lines that contain no words."""

    def is_nonblank_without_words(row: Column) -> Column:
        return ~text.has_letter(row["line_text"]) & ~text.is_blank(row["line_text"])

    lines_df = _read_lines(spark, data_dir).select("line_id", "file_path", "line_text")
    return rows.filter_rows(lines_df, is_nonblank_without_words)
