"""Current-state table of case reports, updated by upserting revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.sources.versioned import VersionedTable

REPORT_KEY = ("location_key", "report_date")
# Ordering columns that determine the latest revision of a report.
REVISION_ORDER = ("issued_at", "revision_id")
REPORT_COLUMNS = (*REPORT_KEY, "country_code", "subregion1_name", "new_confirmed")
_SCHEMA = (
    "location_key STRING, report_date DATE, country_code STRING, subregion1_name STRING, "
    "new_confirmed STRING, withdrawn BOOLEAN, issued_at TIMESTAMP, revision_id BIGINT"
)


def with_null_revision(df: DataFrame) -> DataFrame:
    """Add null revision columns so that any revision supersedes these rows."""
    null_value = F.lit(None)
    return df.withColumns(
        {
            "issued_at": null_value.cast("timestamp"),
            "revision_id": null_value.cast("long"),
        }
    )


class CaseStore:
    """Case reports, partitioned by week so that a merge rewrites only the affected partitions.

    Withdrawals are kept as tombstones. Otherwise, an older, late-arriving revision would restore
    the withdrawn report.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path).create_if_missing(
            _SCHEMA,
            "trunc(report_date, 'week')",
            sort_by=["country_code"],
            hidden_if="withdrawn",
        )

    def read(self) -> DataFrame:
        """Return the current reports. ``revision_id`` is null if a report was never revised."""
        return self._table.read().drop("issued_at")

    def fill_if_new(self, reports: DataFrame) -> None:
        """Load the original reports if the table has never been written to."""
        if self._table.version().number == 0:
            originals = reports.select(*REPORT_COLUMNS, F.lit(False).alias("withdrawn"))
            self._table.replace(with_null_revision(originals))

    def merge(self, revisions: DataFrame) -> None:
        """Upsert the latest revision per location and date, replacing all rows for that key.

        The merge is idempotent and independent of arrival order.
        """
        updates = revisions.select(*REPORT_COLUMNS, "withdrawn", *REVISION_ORDER)
        self._table.upsert_latest(updates, REPORT_KEY, REVISION_ORDER)
