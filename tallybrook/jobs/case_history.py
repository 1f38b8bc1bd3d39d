"""Case report history with a validity interval for each version (SCD Type 2)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybrook.jobs.case_store import REPORT_COLUMNS, REPORT_KEY
from tallybrook.operators.groups import latest_per_key, semi_join_keys, anti_join_keys
from tallybrook.session import stored
from tallybrook.sources.versioned import VersionedTable

_SCHEMA = (
    "location_key STRING, report_date DATE, country_code STRING, subregion1_name STRING, "
    "new_confirmed STRING, revision_id BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP, "
    "withdrawn BOOLEAN"
)


class CaseHistory:
    """SCD Type 2 table of case reports, partitioned by week, for point-in-time queries.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Original
    reports have a null ``valid_from`` and current versions have a null ``valid_to``. Withdrawals
    are kept as tombstones, so an older, late-arriving revision is closed at the withdrawal time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path).create_if_missing(
            _SCHEMA,
            "trunc(report_date, 'week')",
            sort_by=["country_code"],
            hidden_if="withdrawn",
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def in_force(self, as_of: datetime) -> DataFrame:
        """Return the report versions that were valid at ``as_of``."""
        has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of)
        not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
        return self.read().filter(has_started & not_expired)

    def fill_if_new(self, reports: DataFrame) -> None:
        """Load the original reports if the table has never been written to."""
        if self._table.version().number == 0:
            originals = reports.select(*REPORT_COLUMNS, F.lit(False).alias("withdrawn"))
            self._table.replace(self._table.read_all().unionByName(originals, True))

    def merge(self, revisions: DataFrame) -> None:
        """Merge revisions into the history by ``issued_at``, regardless of arrival order.

        Ties are broken by the highest ``revision_id``. The merge is idempotent and rewrites only
        the affected weekly partitions.
        """
        base_version = self._table.version()
        key_cols = list(REPORT_KEY)
        partitions = self._table.partitions_of(revisions)
        if not partitions:
            return
        revised_keys = stored(revisions.select(key_cols).distinct(), "revised-reports")
        history = self._table.read_all(partitions, base_version)
        affected = semi_join_keys(history, revised_keys).drop("valid_to")
        is_original = F.col("revision_id").isNull()

        incoming = revisions.withColumnRenamed("issued_at", "valid_from").select(
            affected.columns
        )
        candidates = affected.filter(~is_original).unionByName(incoming)
        window = Window.partitionBy(key_cols).orderBy("valid_from")
        versions = latest_per_key(
            candidates, [*key_cols, "valid_from"], ["revision_id"]
        ).withColumns(
            {
                "valid_to": F.lead("valid_from").over(window),
                "place": F.row_number().over(window),
            }
        )
        versions = stored(versions, "versions")
        first_revisions = versions.filter("place = 1").select(
            *key_cols, F.col("valid_from").alias("valid_to")
        )
        closed_originals = affected.filter(is_original).join(first_revisions, key_cols)

        merged = (
            anti_join_keys(history, revised_keys)
            .unionByName(closed_originals)
            .unionByName(versions.drop("place"))
        )
        self._table.replace(merged, partitions, base=base_version)
