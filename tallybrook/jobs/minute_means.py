"""Recompute per-minute means in batch to backfill or repair a table."""

from pyspark.sql import DataFrame

from tallybrook.operators.messages import valid_numbers
from tallybrook.operators.windows import window_means
from tallybrook.session import materialize
from tallybrook.sources.versioned import VersionedTable, utc_days

MINUTE_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, n BIGINT, mean DOUBLE"


def open_minute_table(table: VersionedTable) -> VersionedTable:
    """Create the per-minute means table, partitioned by day, if it does not exist."""
    return table.create_if_missing(
        MINUTE_SCHEMA, utc_days("window_start"), ["window_start"]
    )


def backfill_minute_means(
    messages: DataFrame, table: VersionedTable, time_col: str = "received_at"
) -> None:
    """Upsert the mean of each minute that has a valid message, leaving other minutes unchanged."""
    means = materialize(window_means(valid_numbers(messages), time_col))
    open_minute_table(table).upsert(means, ["window_start"])
