"""Incrementally update per-location means from a stream of revisions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybrook.functions.integers import int_or_default
from tallybrook.jobs.case_store import REPORT_KEY, REVISION_ORDER, with_null_revision
from tallybrook.operators.cases import filter_after_cutoff, subtotals
from tallybrook.operators.groups import semi_join_keys
from tallybrook.session import cached
from tallybrook.sources.versioned import VersionedTable, hash_buckets
from tallybrook.streaming.runner import Stage, StreamJob

MEAN_SCHEMA = "location_key STRING, n BIGINT, mean DOUBLE, is_gone BOOLEAN"
_DAY_SCHEMA = (
    "location_key STRING, report_date DATE, n BIGINT, total BIGINT, "
    "issued_at TIMESTAMP, revision_id BIGINT"
)


def revised_mean_job(
    reports: DataFrame,
    revisions: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    cutoff: date,
) -> StreamJob:
    """Build a job that updates per-location means after ``cutoff`` from out-of-order revisions.

    Reports are read once and aggregated into a count and total per location and day. A revision
    replaces that daily aggregate unless a later revision was already applied, and the location's
    mean is then recomputed. Each micro-batch writes only the affected aggregates and means.
    The cutoff may be advanced on restart.
    """
    spark = table.spark
    table.create_if_missing(
        MEAN_SCHEMA, hash_buckets(spark, "location_key"), hidden_if="is_gone"
    )
    daily = VersionedTable(spark, f"{checkpoint}/days")
    daily.create_if_missing(_DAY_SCHEMA, table.version().partition_by)

    previous_cutoff = table.version().marks.get("cutoff", 0)
    if cutoff.toordinal() < previous_cutoff:
        raise ValueError(
            f"the cutoff cannot move back from {date.fromordinal(previous_cutoff)}"
        )

    is_first_run = daily.version().number == 0
    if is_first_run:
        daily.replace(
            with_null_revision(
                subtotals(filter_after_cutoff(reports, cutoff), *REPORT_KEY)
            )
        )
    if is_first_run or cutoff.toordinal() > previous_cutoff:
        table.replace(
            _means(daily.read(), cutoff), marks={"cutoff": cutoff.toordinal()}
        )

    def write_batch(batch_df: DataFrame, _) -> None:
        daily.patch_latest(batch_df, REPORT_KEY, REVISION_ORDER)
        with cached(batch_df.select("location_key").distinct()) as keys_df:
            table.patch(
                _means(semi_join_keys(daily.read(), keys_df), cutoff), ["location_key"]
            )

    count = (~F.col("withdrawn")).cast("long")
    total = count * int_or_default(F.col("new_confirmed"))
    updates_df = filter_after_cutoff(revisions, cutoff).select(
        *REPORT_KEY, count.alias("n"), total.alias("total"), *REVISION_ORDER
    )
    return StreamJob(checkpoint, [Stage("revisions", updates_df, write_batch)])


def _means(daily_df: DataFrame, cutoff: date) -> DataFrame:
    count = F.sum("n")
    mean = F.try_divide(F.sum("total"), count)
    by_location = filter_after_cutoff(daily_df, cutoff).groupBy("location_key")
    return by_location.agg(
        count.alias("n"), mean.alias("mean"), (count == 0).alias("is_gone")
    )
