"""Means and trends of daily case reports.

Reports store their case count as a string in ``new_confirmed``. Missing or malformed counts
default to zero and stay in the denominator; :mod:`tallybrook.operators.case_audits` measures
the impact of that default.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybrook.functions.formats import format_delimited_row, key_label
from tallybrook.functions.integers import EXACT_INTEGER_TYPE, int_or_default
from tallybrook.functions.text import or_empty
from tallybrook.operators.groups import mean_per_key, top_per_key

INCIDENCE_POPULATION = 100_000


def filter_by_country(reports: DataFrame, country: str) -> DataFrame:
    """Return reports whose country code matches ``country`` exactly."""
    return reports.filter(F.col("country_code") == country)


def filter_after_cutoff(reports: DataFrame, cutoff: date) -> DataFrame:
    """Return reports dated strictly after ``cutoff``, including future-dated ones."""
    return reports.filter(F.col("report_date") > cutoff)


def in_days_until(reports: DataFrame, end_date: date, days: int) -> DataFrame:
    """Return reports from the ``days``-day window ending on ``end_date``, inclusive."""
    return reports.filter(
        F.col("report_date").between(end_date - timedelta(days - 1), end_date)
    )


def clean_reports(reports: DataFrame) -> DataFrame:
    """Add non-null ``confirmed`` (the parsed case count) and ``region_name`` columns."""
    return reports.withColumns(
        {
            "confirmed": int_or_default(F.col("new_confirmed")),
            "region_name": or_empty("subregion1_name"),
        }
    )


def subtotals(reports: DataFrame, *key: str) -> DataFrame:
    """Compute the report count ``n`` and case ``total`` per key."""
    grouped = clean_reports(reports).groupBy(*key)
    return grouped.agg(F.count("*").alias("n"), F.sum("confirmed").alias("total"))


def location_means(reports: DataFrame) -> DataFrame:
    """Compute the report count ``n`` and ``mean`` case count per location."""
    return mean_per_key(clean_reports(reports), ["location_key"], "confirmed")


def labelled_means(
    reports: DataFrame, key: Sequence[str] = ("location_key",)
) -> DataFrame:
    """Compute each location's mean, repeated for every region name it has used.

    Reports are scanned once and pre-aggregated by name; the mean is derived from those subtotals.
    """
    location_window = Window.partitionBy(*key)
    n = F.sum("n").over(location_window)
    total = F.sum("total").over(location_window)
    return subtotals(reports, *key, "region_name").select(
        *key, "region_name", n.alias("n"), (total / n).alias("mean")
    )


def with_report_line(means: DataFrame) -> DataFrame:
    """Add a text report ``line``, ``key:(name);mean``, to the output of :func:`labelled_means`."""
    label = key_label(F.col("location_key"), F.col("region_name"))
    return means.withColumn("line", format_delimited_row(label, F.col("mean")))


def trailing_means(reports: DataFrame, days: int) -> DataFrame:
    """Compute the trailing ``days``-day mean for each location and report date."""
    daily = subtotals(
        reports.dropna(subset="report_date"), "location_key", "report_date"
    )
    date_window = Window.partitionBy("location_key").orderBy(F.unix_date("report_date"))
    trailing_window = date_window.rangeBetween(1 - days, 0)
    n = F.sum("n").over(trailing_window)
    total = F.sum("total").over(trailing_window)
    return daily.select(
        "location_key", "report_date", n.alias("n"), (total / n).alias("mean")
    )


def mean_change(reports: DataFrame, run_date: date, days: int) -> DataFrame:
    """Compute each location's means for the current and previous periods, and their ratio."""
    is_current = F.col("report_date") > run_date - timedelta(days)
    current = F.col("current_mean")
    previous = F.col("previous_mean")
    return (
        clean_reports(in_days_until(reports, run_date, 2 * days))
        .groupBy("location_key")
        .agg(
            F.avg(F.when(is_current, F.col("confirmed"))).alias("current_mean"),
            F.avg(F.when(~is_current, F.col("confirmed"))).alias("previous_mean"),
        )
        .withColumn("ratio", F.when(previous > 0, current / previous))
    )


def top_by_incidence(
    reports: DataFrame, locations: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` locations per country by mean daily cases per 100,000 people."""
    populated = locations.filter(
        (F.col("population") > 0) & F.col("country_code").isNotNull()
    )
    rates = (
        location_means(reports)
        .join(populated, "location_key")
        .withColumn(
            "incidence", F.col("mean") * INCIDENCE_POPULATION / F.col("population")
        )
    )
    # Round so that rates differing only by floating-point error are treated as ties.
    order = [F.round("incidence", 9).desc(), "location_key"]
    return top_per_key(rates, "country_code", order, k, "place_rank").select(
        "country_code", "place_rank", "location_key", "place_name", "mean", "incidence"
    )


def weekly_totals(reports: DataFrame) -> DataFrame:
    """Count reports, reporting locations and cases per country and week (Monday to Sunday)."""
    reports_with_week = reports.dropna(subset="report_date").withColumn(
        "week_start", F.trunc("report_date", "week")
    )
    return (
        subtotals(reports_with_week, "country_code", "week_start", "location_key")
        .groupBy("country_code", "week_start")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_locations"),
            F.sum("total").alias("total"),
        )
        .withColumn("mean", F.col("total") / F.col("n"))
    )


def fit_trends(reports: DataFrame, run_date: date, days: int) -> DataFrame:
    """Fit a least-squares line to each location's case counts, with ``intercept`` at the run date.

    Locations with only one report date have no trend and are omitted. The sums use exact
    arithmetic, so a large outlier does not cause precision loss in a small slope.
    """
    x = F.datediff("report_date", F.lit(run_date)).cast("long")
    y = F.col("confirmed")
    sums = (
        clean_reports(in_days_until(reports, run_date, days))
        .groupBy("location_key")
        .agg(
            F.count("*").alias("n"),
            F.sum(x).cast(EXACT_INTEGER_TYPE).alias("x"),
            F.sum(y).cast(EXACT_INTEGER_TYPE).alias("y"),
            F.sum(x * x).cast(EXACT_INTEGER_TYPE).alias("xx"),
            F.sum((x * y).cast(EXACT_INTEGER_TYPE)).alias("xy"),
        )
    )
    return sums.filter("n * xx > x * x").selectExpr(
        "location_key",
        "n",
        "double(n * xy - x * y) / double(n * xx - x * x) AS slope",
        "double(xx * y - x * xy) / double(n * xx - x * x) AS intercept",
    )
