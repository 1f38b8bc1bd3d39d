"""Queries that load ``daily_cases`` into tables and apply ``case_revisions`` to them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.jobs.case_history import CaseHistory
from tallybrook.jobs.case_store import CaseStore
from tallybrook.jobs.loads import load_records
from tallybrook.operators.groups import cogroup, count_by_side
from tallybrook.plans.regional import CUTOFF
from tallybrook.plans.shared_sql import integer_sql
from tallybrook.plans.workspace import Workspace
from tallybrook.sources.dataset import as_topic, read_table
from tallybrook.streaming.cases import revised_mean_job

# Revisions issued before this time are merged into the history last to simulate late arrival.
LATE_BEFORE = datetime(2024, 2, 6, tzinfo=UTC)

RECORD_DECLARATION = """{"fields": [
    {"name": "report_date", "type": "DATE", "mode": "REQUIRED"},
    {"name": "new_confirmed", "type": "STRING", "mode": "NULLABLE"},
    {"name": "location_key", "type": "STRING", "mode": "REQUIRED"},
    {"name": "subregion1_name", "type": "STRING", "mode": "NULLABLE"}
]}"""


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_cases")


COMPLETE_RECORDS_SQL = """
    SELECT report_date, new_confirmed, location_key, subregion1_name FROM daily_cases
    WHERE report_date IS NOT NULL AND location_key IS NOT NULL
"""


def table_create_if_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table with a declared schema in two batches: older reports, then the rest."""
    workspace = Workspace(spark, "table_create_if_needed")
    table = workspace.table("records")
    quarantine = workspace.table("quarantine")
    reports_df = _read_reports(spark, data_dir)
    is_older = F.col("report_date") <= CUTOFF
    for batch_filter in (is_older, ~is_older | F.col("report_date").isNull()):
        load_records(
            reports_df.filter(batch_filter), RECORD_DECLARATION, table, quarantine
        )
    return table.read()


REPORTED_AND_REVISED_SQL = """
    SELECT location_key, coalesce(reported, []) AS reported, coalesce(revised, []) AS revised
    FROM (SELECT location_key, list(new_confirmed ORDER BY new_confirmed NULLS FIRST) AS reported
          FROM daily_cases GROUP BY ALL)
    FULL JOIN (SELECT location_key,
                      list(new_confirmed ORDER BY new_confirmed NULLS FIRST) AS revised
               FROM case_revisions GROUP BY ALL) USING (location_key)
"""


def cogroup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup reported and revised case counts into two arrays per location."""
    sources = {
        "reported": (_read_reports(spark, data_dir), "new_confirmed"),
        "revised": (read_table(spark, data_dir, "case_revisions"), "new_confirmed"),
    }
    return cogroup("location_key", sources)


VALUE_COUNTS_BY_SIDE_SQL = """
    SELECT location_key, new_confirmed, count(*) FILTER (NOT is_revised) AS n_reported,
           count(*) FILTER (is_revised) AS n_revised
    FROM (SELECT location_key, new_confirmed, false AS is_revised FROM daily_cases
          UNION ALL SELECT location_key, new_confirmed, true FROM case_revisions)
    GROUP BY ALL
"""


def cogroup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports and revisions per location and value; unlike arrays, fits any group size."""
    source_tables = {"n_reported": "daily_cases", "n_revised": "case_revisions"}
    return count_by_side(
        {
            count_col: read_table(spark, data_dir, table_name).select(
                "location_key", "new_confirmed"
            )
            for count_col, table_name in source_tables.items()
        }
    )


REPORT_VERSIONS_SQL = """
    WITH counted AS (
        SELECT *, make_timestamp(epoch_us(issued_at)) AS valid_from FROM case_revisions
        QUALIFY row_number() OVER (PARTITION BY location_key, report_date, issued_at
                                   ORDER BY revision_id DESC) = 1)
    SELECT location_key, report_date, country_code, subregion1_name, new_confirmed, revision_id,
           valid_from, lead(valid_from) OVER (PARTITION BY location_key, report_date
                                              ORDER BY valid_from) AS valid_to
    FROM counted QUALIFY NOT withdrawn
    UNION ALL
    SELECT location_key, report_date, country_code, subregion1_name, new_confirmed, NULL, NULL,
           first_revised
    FROM daily_cases
    LEFT JOIN (SELECT location_key, report_date, min(valid_from) AS first_revised
               FROM counted GROUP BY ALL) USING (location_key, report_date)
"""


def case_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 report history after merging newer revisions before older ones."""
    history = CaseHistory(
        spark, Workspace(spark, "case_report_versions").path("history")
    )
    history.fill_if_new(_read_reports(spark, data_dir))
    revisions_df = read_table(spark, data_dir, "case_revisions")
    is_late = F.col("issued_at") < LATE_BEFORE
    for batch_filter in (~is_late, is_late):
        history.merge(revisions_df.filter(batch_filter))
    return history.read()


REVISED_REPORTS_SQL = """
    SELECT location_key, report_date, country_code, subregion1_name, new_confirmed,
           NULL::BIGINT AS revision_id
    FROM daily_cases ANTI JOIN case_revisions USING (location_key, report_date)
    UNION ALL
    SELECT location_key, report_date, country_code, subregion1_name, new_confirmed, revision_id
    FROM case_revisions
    QUALIFY row_number() OVER (PARTITION BY location_key, report_date
                               ORDER BY issued_at DESC, revision_id DESC) = 1 AND NOT withdrawn
"""


def case_revisions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reports after upserting revisions and deleting withdrawn reports."""
    store = CaseStore(spark, Workspace(spark, "case_revisions_merge").path("reports"))
    store.fill_if_new(_read_reports(spark, data_dir))
    store.merge(read_table(spark, data_dir, "case_revisions"))
    return store.read()


REVISED_MEANS_SQL = f"""
    SELECT location_key, count(*) AS n, avg(coalesce({integer_sql("new_confirmed")}, 0)) AS mean
    FROM ({REVISED_REPORTS_SQL}) WHERE report_date > DATE '2024-01-01' GROUP BY ALL
"""


def stream_regional_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's 30-day mean after applying the revision stream."""
    workspace = Workspace(spark, "stream_regional_mean")
    reports_df = _read_reports(spark, data_dir)
    table = workspace.versioned_table("means")
    revisions_stream = as_topic(spark, data_dir, "case_revisions").stream()
    revised_mean_job(
        reports_df, revisions_stream, table, workspace.checkpoint, CUTOFF
    ).drain()
    return table.read()
