"""Queries for the regional report on ``daily_cases`` and its intermediate steps."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.functions import formats, integers, text, times
from tallybrook.jobs import regional_reports
from tallybrook.operators import cases, rows
from tallybrook.plans.shared_sql import REPORTS
from tallybrook.plans.workspace import Workspace
from tallybrook.sources.dataset import read_table
from tallybrook.sources.warehouse import (
    DEFAULT_COUNTRY,
    DEFAULT_DAYS,
    read_recent_reports,
)

# The built-in queries use a fixed run date so that their results are reproducible.
RUN_DATE = date(2024, 1, 31)
CUTOFF = times.cutoff_date(RUN_DATE, DEFAULT_DAYS)

RECENT = f"(SELECT * FROM {REPORTS} WHERE report_date > DATE '2024-01-01')"
_SELECTED = f"(SELECT * FROM {RECENT} WHERE country_code = 'UA')"


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_cases")


@contextmanager
def _registered_reports(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Register the reports as a temporary view for jobs that take a table name."""
    view_name = f"daily_cases_{uuid.uuid4().hex}"
    _read_reports(spark, data_dir).createTempView(view_name)
    try:
        yield view_name
    finally:
        spark.catalog.dropTempView(view_name)


ONE_COUNTRY_SQL = "SELECT * FROM daily_cases WHERE country_code = 'UA'"


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default country's reports for all dates."""
    return cases.filter_by_country(_read_reports(spark, data_dir), DEFAULT_COUNTRY)


RECENT_REPORTS_SQL = "SELECT * FROM daily_cases WHERE report_date > DATE '2024-01-01'"


def filter_trailing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports dated after the cutoff for all countries."""
    return cases.filter_after_cutoff(_read_reports(spark, data_dir), CUTOFF)


CUTOFF_EFFECT_SQL = """
    SELECT country_code, strftime(DATE '2024-01-31' - 30, '%Y-%m-%d') AS cutoff,
           count(*) AS n_reports, count(*) FILTER (report_date > DATE '2024-01-31' - 30) AS n_recent
    FROM daily_cases GROUP BY country_code
"""


def cutoff_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cutoff date with each country's total and post-cutoff report counts."""
    return (
        _read_reports(spark, data_dir)
        .groupBy("country_code", formats.date_text(F.lit(CUTOFF)).alias("cutoff"))
        .agg(
            F.count("*").alias("n_reports"),
            F.count_if(F.col("report_date") > CUTOFF).alias("n_recent"),
        )
    )


SELECTED_REPORTS_SQL = f"{ONE_COUNTRY_SQL} AND report_date > DATE '2024-01-01'"


def sql_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one country's recent reports from a named table with a parameterized query."""
    with _registered_reports(spark, data_dir) as table:
        return read_recent_reports(spark, table, run_date=RUN_DATE)


REPORT_RECORDS_SQL = f"""
    SELECT report_date::VARCHAR AS date_text, new_confirmed, location_key, subregion1_name
    FROM {_SELECTED}
"""


def project_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the selected rows to the four string columns used by the report."""
    date_text = formats.date_text(F.col("report_date")).alias("date_text")
    selected_df = sql_source(spark, data_dir)
    return selected_df.select(
        date_text, "new_confirmed", "location_key", "subregion1_name"
    )


CLEANED_COUNTS_SQL = (
    f"SELECT location_key, report_date, new_confirmed, confirmed FROM {REPORTS}"
)


def int_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw case count with its cleaned integer value."""
    cleaned_df = cases.clean_reports(_read_reports(spark, data_dir))
    return cleaned_df.select(
        "location_key", "report_date", "new_confirmed", "confirmed"
    )


CLEANED_NAMES_SQL = (
    f"SELECT location_key, report_date, subregion1_name, region_name FROM {REPORTS}"
)


def null_to_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw region name with its display name, which is empty for nulls."""
    cleaned_df = cases.clean_reports(_read_reports(spark, data_dir))
    return cleaned_df.select(
        "location_key", "report_date", "subregion1_name", "region_name"
    )


LOCATION_COUNTS_SQL = f"SELECT location_key, confirmed FROM {_SELECTED}"


def key_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location key and cleaned case count of each selected row."""
    return cases.clean_reports(sql_source(spark, data_dir)).select(
        "location_key", "confirmed"
    )


LOCATION_LABELS_SQL = f"SELECT location_key, region_name FROM {_SELECTED}"


def key_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location key and region name of each selected row."""
    return cases.clean_reports(sql_source(spark, data_dir)).select(
        "location_key", "region_name"
    )


LOCATION_NAMES_SQL = f"SELECT DISTINCT location_key, region_name FROM {_SELECTED}"


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (location key, region name) pairs in the selected rows."""
    return key_label(spark, data_dir).distinct()


KEY_LABELS_SQL = f"""
    SELECT *, location_key || ':(' || region_name || ')' AS label FROM ({LOCATION_NAMES_SQL})
"""


def format_key_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``location:(region)`` label to each distinct (location key, region name) pair."""
    label = formats.key_label(F.col("location_key"), F.col("region_name"))
    return distinct_pairs(spark, data_dir).withColumn("label", label)


LOCATION_MEANS_SQL = f"""
    SELECT location_key, count(*) AS n, avg(confirmed) AS mean FROM {_SELECTED} GROUP BY ALL
"""


def mean_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily case count for each selected location."""
    return cases.location_means(sql_source(spark, data_dir))


NAMED_MEANS_SQL = f"""
    SELECT * FROM ({LOCATION_NAMES_SQL}) JOIN ({LOCATION_MEANS_SQL}) USING (location_key)
"""


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join region names to location means (many-to-one), aggregating both sides first."""
    return distinct_pairs(spark, data_dir).join(
        mean_per_key(spark, data_dir), "location_key"
    )


# Shortest round-trip form of the mean, in scientific notation below 0.001 and from 10,000,000 up.
_MEAN_TEXT = r"""
    CASE WHEN mean = 0 OR (abs(mean) >= 1e-3 AND abs(mean) < 1e7) THEN mean::VARCHAR
    ELSE regexp_replace(
        [shown FOR shown IN [printf('%.' || digits || 'E', mean) FOR digits IN range(1, 17)]
         IF shown::DOUBLE = mean][1], 'E\+?(-?)0*', 'E\1') END
"""
REGIONAL_REPORT_SQL = f"""
    SELECT location_key, region_name, mean,
           location_key || ':(' || region_name || ');' || {_MEAN_TEXT} AS line
    FROM ({LOCATION_NAMES_SQL})
    JOIN (SELECT location_key, sum(confirmed)::DOUBLE / count(*) AS mean
          FROM {_SELECTED} GROUP BY ALL) USING (location_key)
"""


def format_delimited_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional report rows with their formatted lines, without writing them."""
    return cases.with_report_line(
        cases.labelled_means(sql_source(spark, data_dir)).drop("n")
    )


def regional_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the regional report as text: one country's 30-day mean per location."""
    output = Workspace(spark, "regional_mean").path("report")
    with _registered_reports(spark, data_dir) as table:
        return regional_reports.write_regional_report(
            spark, table, output, run_date=RUN_DATE
        )


COUNTRY_REPORTS_SQL = f"""
    SELECT DISTINCT country_code, location_key, region_name, count(*) OVER place AS n,
           avg(confirmed) OVER place AS mean
    FROM {RECENT} WHERE country_code IS NOT NULL
    WINDOW place AS (PARTITION BY country_code, location_key)
"""


def regional_mean_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled means of all countries, partitioned by country, and read them back."""
    output = Workspace(spark, "regional_mean_all_countries").path("reports")
    regional_reports.write_country_reports(
        _read_reports(spark, data_dir), output, run_date=RUN_DATE
    )
    return regional_reports.read_country_reports(spark, output)


LABELLED_RECORDS_SQL = f"""
    SELECT location_key, strftime(report_date, '%Y-%m-%d') AS date_text,
           location_key || ':(' || region_name || ')' AS key_label, confirmed
    FROM {REPORTS}
"""


def map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw report to one cleaned, labelled record."""

    def to_record(report: Column) -> Column:
        return F.struct(
            report["location_key"],
            formats.date_text(report["report_date"]),
            formats.key_label(
                report["location_key"], text.or_empty(report["subregion1_name"])
            ),
            integers.int_or_default(report["new_confirmed"]),
        )

    schema = "location_key STRING, date_text STRING, key_label STRING, confirmed INT"
    return rows.map_rows(_read_reports(spark, data_dir), to_record, schema)
