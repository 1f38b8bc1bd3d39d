"""Data quality checks for issues hidden by regional means: invalid counts, name conflicts, gaps."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybrook.functions.integers import parse_int
from tallybrook.operators.cases import clean_reports


def audit_counts(reports: DataFrame) -> DataFrame:
    """Count valid, missing and malformed case counts per location.

    Also computes two means: one treating invalid values as zero and one excluding them.
    """
    location_stats = (
        reports.withColumn("good", parse_int(F.col("new_confirmed")))
        .groupBy("location_key")
        .agg(
            F.count("*").alias("n"),
            F.count("new_confirmed").alias("n_given"),
            F.count("good").alias("n_good"),
            F.sum("good").alias("total"),
        )
    )
    return location_stats.select(
        "location_key",
        "n_good",
        (F.col("n") - F.col("n_given")).alias("n_missing"),
        (F.col("n_given") - F.col("n_good")).alias("n_malformed"),
        (F.zeroifnull("total") / F.col("n")).alias("mean_with_zeros"),
        F.try_divide("total", "n_good").alias("mean_of_good"),
    )


def find_name_conflicts(reports: DataFrame) -> DataFrame:
    """Return each region name and its date range for locations with more than one name."""
    return (
        clean_reports(reports)
        .groupBy("location_key", "region_name")
        .agg(
            F.count("*").alias("n"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
        )
        .withColumn("n_names", F.count("*").over(Window.partitionBy("location_key")))
        .filter(F.col("n_names") > 1)
    )


def find_reporting_gaps(reports: DataFrame, run_date: date) -> DataFrame:
    """Find date ranges with no reports, from each location's first report through ``run_date``.

    Report dates are packed into bitmaps of 64 days per row to reduce shuffle size.
    """
    epoch_day = F.unix_date("report_date")
    report_dates = (
        reports.filter(F.col("report_date") <= run_date)
        .withColumns(
            {"block": F.shiftright(epoch_day, 6), "bit": epoch_day.bitwiseAND(63)}
        )
        .groupBy("location_key", "block")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("reported"))
        .repartition("location_key")
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.bit_get("reported", "bit") == 1)
        .selectExpr(
            "location_key", "date_from_unix_date(block * 64 + bit) AS report_date"
        )
    )
    next_report = F.lead("report_date").over(
        Window.partitionBy("location_key").orderBy("report_date")
    )
    gaps = report_dates.select(
        "location_key",
        F.date_add("report_date", 1).alias("gap_start"),
        F.date_sub(F.coalesce(next_report, F.lit(run_date + timedelta(1))), 1).alias(
            "gap_end"
        ),
    )
    n_days = F.datediff("gap_end", "gap_start") + 1
    return gaps.withColumn("n_days", n_days).filter(F.col("n_days") > 0)
