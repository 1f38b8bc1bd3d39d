"""Trend, data quality and modeling queries over ``daily_cases`` for all countries."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallybrook.models import curves, forecast
from tallybrook.operators import case_audits, cases, hierarchy
from tallybrook.plans.regional import RECENT, RUN_DATE, filter_trailing_days
from tallybrook.plans.shared_sql import REPORTS
from tallybrook.session import materialize
from tallybrook.sources.dataset import read_table
from tallybrook.sources.warehouse import DEFAULT_DAYS

log = logging.getLogger(__name__)

# Forecast as of a week before the run date so predictions can be backtested against actuals.
FORECAST_AS_OF = RUN_DATE - timedelta(forecast.WEEK)


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_cases")


TRAILING_MEANS_SQL = f"""
    SELECT DISTINCT location_key, report_date, count(*) OVER span AS n,
           avg(confirmed) OVER span AS mean
    FROM {REPORTS} WHERE report_date IS NOT NULL
    WINDOW span AS (PARTITION BY location_key ORDER BY report_date
                    RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""


def regional_mean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 30-day mean for each location and report date."""
    return cases.trailing_means(_read_reports(spark, data_dir), DEFAULT_DAYS)


MEAN_CHANGE_SQL = f"""
    SELECT location_key,
           avg(confirmed) FILTER (report_date >= DATE '2024-01-02') AS current_mean,
           avg(confirmed) FILTER (report_date <= DATE '2024-01-01') AS previous_mean,
           CASE WHEN previous_mean > 0 THEN current_mean / previous_mean END AS ratio
    FROM {REPORTS} WHERE report_date BETWEEN DATE '2023-12-03' AND DATE '2024-01-31'
    GROUP BY location_key
"""


def regional_mean_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's mean over the last 30 days with the previous 30 days."""
    return cases.mean_change(_read_reports(spark, data_dir), RUN_DATE, DEFAULT_DAYS)


TOP_INCIDENCE_SQL = f"""
    SELECT country_code,
           row_number() OVER (PARTITION BY country_code
                              ORDER BY round(incidence, 9) DESC, location_key)::INT AS place_rank,
           location_key, place_name, mean, incidence
    FROM (SELECT *, mean * 100000 / population AS incidence
          FROM (SELECT location_key, avg(confirmed) AS mean FROM {RECENT} GROUP BY ALL)
          JOIN locations USING (location_key)
          WHERE population > 0 AND country_code IS NOT NULL)
    QUALIFY place_rank <= 10
"""


def top_regions_by_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten locations by cases per capita."""
    locations_df = read_table(spark, data_dir, "locations")
    return cases.top_by_incidence(filter_trailing_days(spark, data_dir), locations_df)


WEEKLY_TOTALS_SQL = f"""
    SELECT country_code, date_trunc('week', report_date)::DATE AS week_start, count(*) AS n,
           count(DISTINCT location_key) AS n_locations, sum(confirmed)::BIGINT AS total,
           avg(confirmed) AS mean
    FROM {REPORTS} WHERE report_date IS NOT NULL GROUP BY ALL
"""


def weekly_country_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cases, reports and reporting locations by country and week."""
    return cases.weekly_totals(_read_reports(spark, data_dir))


TRENDS_SQL = f"""
    SELECT location_key, count(*) AS n,
           (n * sum(x * confirmed) - sum(x) * sum(confirmed))
               / (n * sum(x * x) - sum(x) * sum(x)) AS slope,
           avg(confirmed) - slope * avg(x) AS intercept
    FROM (SELECT *, report_date - DATE '2024-01-31' AS x FROM {REPORTS})
    WHERE x BETWEEN -29 AND 0 GROUP BY location_key HAVING count(DISTINCT x) > 1
"""


def regional_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each location's last 30 days to detect rising or falling cases."""
    return cases.fit_trends(_read_reports(spark, data_dir), RUN_DATE, DEFAULT_DAYS)


SUBTREE_TOTALS_SQL = f"""
    WITH RECURSIVE members(top, member) AS (
        SELECT location_key, location_key FROM locations
        UNION
        SELECT top, location_key FROM members JOIN locations ON parent_key = member)
    SELECT top AS location_key, count(DISTINCT member) AS n_places, count(confirmed) AS n,
           coalesce(sum(confirmed), 0)::BIGINT AS total
    FROM members LEFT JOIN {RECENT} recent ON member = recent.location_key GROUP BY top
"""


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the last 30 days of cases for each location and all its descendants."""
    locations_df = read_table(spark, data_dir, "locations")
    return hierarchy.roll_up_cases(filter_trailing_days(spark, data_dir), locations_df)


COUNT_AUDIT_SQL = f"""
    SELECT location_key, count(good) AS n_good,
           count(*) FILTER (new_confirmed IS NULL) AS n_missing,
           count(*) FILTER (new_confirmed IS NOT NULL AND good IS NULL) AS n_malformed,
           avg(confirmed) AS mean_with_zeros, avg(good) AS mean_of_good
    FROM {RECENT} GROUP BY ALL
"""


def regional_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recent missing or malformed values and show how zero-filling affects each mean."""
    return case_audits.audit_counts(filter_trailing_days(spark, data_dir))


NAME_CONFLICTS_SQL = f"""
    SELECT location_key, region_name, count(*) AS n, min(report_date) AS first_date,
           max(report_date) AS last_date, count(*) OVER (PARTITION BY location_key) AS n_names
    FROM {REPORTS} GROUP BY location_key, region_name QUALIFY n_names > 1
"""


def region_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations with multiple region names, which appear once per name in the report."""
    return case_audits.find_name_conflicts(_read_reports(spark, data_dir))


REPORTING_GAPS_SQL = """
    WITH calendar AS (
        SELECT location_key,
               unnest(generate_series(min(report_date), DATE '2024-01-31', INTERVAL 1 DAY))::DATE
                   AS report_date
        FROM daily_cases GROUP BY location_key),
    missing AS (
        SELECT *, report_date
                  - row_number() OVER (PARTITION BY location_key ORDER BY report_date)::INT AS gap
        FROM calendar ANTI JOIN daily_cases USING (location_key, report_date))
    SELECT location_key, min(report_date) AS gap_start, max(report_date) AS gap_end,
           count(*)::INT AS n_days
    FROM missing GROUP BY location_key, gap
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's date ranges with no reports, which are excluded from its mean."""
    return case_audits.find_reporting_gaps(_read_reports(spark, data_dir), RUN_DATE)


def regional_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's cases per location and log the holdout error."""
    reports_df = _read_reports(spark, data_dir)
    forecasts_df = materialize(forecast.forecast_week(reports_df, FORECAST_AS_OF))
    log.info(
        "held-out errors: %s",
        _last_week_errors(forecasts_df, reports_df).first().asDict(),
    )
    return forecasts_df


def regional_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and 30-day mean baseline holdout errors as one row, for monitoring."""
    reports_df = _read_reports(spark, data_dir)
    return _last_week_errors(
        forecast.forecast_week(reports_df, FORECAST_AS_OF), reports_df
    )


def _last_week_errors(forecasts_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    holdout_df = cases.in_days_until(reports_df, RUN_DATE, forecast.WEEK)
    return forecast.held_out_errors(forecasts_df, holdout_df)


def regional_curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign locations to four clusters by case curve shape over the last 13 weeks."""
    return curves.cluster_profiles(
        curves.weekly_profiles(_read_reports(spark, data_dir), RUN_DATE)
    )
