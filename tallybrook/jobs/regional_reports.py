"""Regional reports of mean daily new cases per location over a lookback window."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.functions.times import cutoff_date
from tallybrook.operators.cases import (
    filter_after_cutoff,
    labelled_means,
    with_report_line,
)
from tallybrook.session import materialize
from tallybrook.sources.schemas import required
from tallybrook.sources.text_files import write_lines
from tallybrook.sources.warehouse import (
    DEFAULT_COUNTRY,
    DEFAULT_DAYS,
    read_recent_reports,
)

_COUNTRY_REPORT_SCHEMA = (
    "country_code STRING, location_key STRING, region_name STRING, n BIGINT, mean DOUBLE, "
    "country STRING"
)


def write_regional_report(
    spark: SparkSession,
    table: str,
    output_path: str,
    country: str = DEFAULT_COUNTRY,
    days: int = DEFAULT_DAYS,
    run_date: date | None = None,
) -> DataFrame:
    """Write one country's ``location:(region);mean`` lines and return the report DataFrame.

    ``run_date`` defaults to today. The job fails if a report has a null ``location_key``.
    """
    if not output_path:
        raise ValueError("an output path is required")
    reports = _require_location_key(
        read_recent_reports(spark, table, country, days, run_date)
    )
    report = materialize(with_report_line(labelled_means(reports).drop("n")))
    write_lines(report, output_path)
    return report


def write_country_reports(
    reports: DataFrame,
    output_path: str,
    days: int = DEFAULT_DAYS,
    run_date: date | None = None,
) -> None:
    """Write the labelled means of all countries in one pass, as Parquet partitioned by country."""
    recent = filter_after_cutoff(reports, cutoff_date(run_date, days)).filter(
        "country_code IS NOT NULL"
    )
    means = labelled_means(
        _require_location_key(recent), ["country_code", "location_key"]
    )
    by_country = means.withColumn(
        "country", _country_partition_value(F.col("country_code"))
    )
    # Rebalance so that small countries get one file and large ones are split across tasks.
    by_country.hint("rebalance", "country").write.partitionBy("country").parquet(
        output_path
    )


def read_country_reports(
    spark: SparkSession, path: str, country: str | None = None
) -> DataFrame:
    """Read the output of :func:`write_country_reports`, optionally pruned to one country."""
    means = spark.read.schema(_COUNTRY_REPORT_SCHEMA).parquet(path)
    if country is not None:
        means = means.filter(
            F.col("country") == _country_partition_value(F.lit(country))
        )
    return means.drop("country")


def _country_partition_value(code: Column) -> Column:
    """Return the country code, or its SHA-256 hash if it is not a safe directory name."""
    return F.when(code.rlike(r"\A[A-Za-z0-9]{1,16}\z"), code).otherwise(
        F.sha2(code, 256)
    )


def _require_location_key(reports: DataFrame) -> DataFrame:
    return reports.withColumn("location_key", required("location_key"))
