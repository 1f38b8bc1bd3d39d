"""Read case reports from a table in the session catalog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybrook.functions.times import cutoff_date

# Default country and lookback window for the regional report.
DEFAULT_COUNTRY = "UA"
DEFAULT_DAYS = 30

_RECENT_REPORTS_SQL = """
    SELECT * FROM IDENTIFIER(:table) WHERE country_code = :country AND report_date > :cutoff
"""


def read_recent_reports(
    spark: SparkSession,
    table: str,
    country: str = DEFAULT_COUNTRY,
    days: int = DEFAULT_DAYS,
    run_date: date | None = None,
) -> DataFrame:
    """Read all columns of a country's reports dated after the cutoff, including future dates.

    Arguments are bound as query parameters rather than interpolated into the SQL, and both
    filters are pushed down to the scan.
    """
    params = {"table": table, "country": country, "cutoff": cutoff_date(run_date, days)}
    return spark.sql(_RECENT_REPORTS_SQL, args=params)
