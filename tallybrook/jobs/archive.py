"""Persistent topic archive with one row per message."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallybrook.operators.groups import FILTER_WORDS, semi_join_keys, anti_join_keys
from tallybrook.session import materialize, stored
from tallybrook.sources.topics import Topic
from tallybrook.sources.versioned import VersionedTable, epoch_hours

_SCHEMA = (
    "message_id STRING, publisher_id BIGINT, published_at TIMESTAMP, payload BINARY, "
    "first_received_at TIMESTAMP, last_received_at TIMESTAMP, n_deliveries BIGINT"
)
_CONTENT_COLUMNS = ("publisher_id", "published_at", "payload")
# This many ids set at most a quarter of the bits in the ``semi_join_keys`` bitmap filter. Above
# this threshold, too many archived rows pass the filter to shuffle them with their payloads.
SELECTIVE_IDS = 64 * FILTER_WORDS // 4


class MessageArchive:
    """Stores the first delivery of each message, partitioned by publish hour."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path).create_if_missing(
            _SCHEMA, epoch_hours("published_at"), sort_by=["message_id"]
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def read_hour(self, timestamp: datetime) -> DataFrame:
        """Read only the partition for the UTC publish hour containing ``timestamp``."""
        return self._table.read([str(int(timestamp.timestamp() // 3600))])

    def replay_hour(
        self, timestamp: datetime, topic: Topic, load_id: str | None = None
    ) -> int | None:
        """Republish one hour's messages once each, preserving their ids and timestamps."""
        messages = self.read_hour(timestamp).select(
            "message_id",
            *_CONTENT_COLUMNS,
            F.col("first_received_at").alias("received_at"),
            F.lit(None).cast("string").alias("origin_id"),
        )
        return topic.append(messages, load_id)

    def merge(self, deliveries: DataFrame, load_id: str) -> None:
        """Upsert messages and count redeliveries. Idempotent per ``load_id``."""
        version = self._table.version()
        if load_id in version.marks:
            return
        incoming_df = deliveries.select(
            "message_id",
            *_CONTENT_COLUMNS,
            F.col("received_at").alias("first_received_at"),
            F.col("received_at").alias("last_received_at"),
            F.lit(1).alias("n_deliveries"),
        )
        load_markers = {load_id: version.number + 1}
        if not version.folders:
            hours = self._table.partitions_of(incoming_df)
            self._table.replace(
                _deduplicate_messages(incoming_df),
                hours,
                load_markers,
                version,
                bulky=True,
            )
            return
        archived_df, hours = self._already_archived(incoming_df)
        redelivered_df = materialize(archived_df)
        changed_df = incoming_df.unionByName(redelivered_df)
        unchanged_df = anti_join_keys(
            self._table.read(hours), redelivered_df.select("message_id")
        )
        merged_df = unchanged_df.unionByName(_deduplicate_messages(changed_df))
        self._table.replace(merged_df, hours, load_markers, version, bulky=True)

    def _already_archived(self, incoming_df: DataFrame) -> tuple[DataFrame, set[str]]:
        """Return archived rows matching the incoming ids, and the hour partitions of both sides.

        A redelivery usually has the same publish time, so full rows are read from the incoming
        batch's partitions. The publish time can differ, so ids in all other partitions are also
        scanned; their payloads are read only from partitions with a match.
        """
        ids, n_ids, hours = self._ids_and_hours(incoming_df)
        full_read_hours = hours if n_ids <= SELECTIVE_IDS else set()
        other_hours_df = self._table.read(
            self._table.version().partitions() - full_read_hours
        )
        candidates_df = self._table.read(full_read_hours).unionByName(
            other_hours_df.select("message_id", "published_at"),
            allowMissingColumns=True,
        )
        matched_df = stored(semi_join_keys(candidates_df, ids, n_ids), "hits")
        matched_hours = set(self._table.partitions_of(matched_df))
        is_full_row = F.col("n_deliveries").isNotNull()
        archived_df = matched_df.filter(is_full_row)
        if hours_to_fetch := matched_hours - full_read_hours:
            ids_to_fetch = matched_df.filter(~is_full_row).select("message_id")
            archived_df = archived_df.unionByName(
                semi_join_keys(self._table.read(hours_to_fetch), ids_to_fetch)
            )
        return archived_df, hours | matched_hours

    def _ids_and_hours(self, incoming_df: DataFrame) -> tuple[DataFrame, int, set[str]]:
        """Compute the distinct incoming ids, their count and their hour partitions in one scan."""
        hours_obs = Observation()
        count_obs = Observation()
        hours = F.collect_set(self._table.partition_name()).alias("hours")
        df = incoming_df.select("message_id", "published_at").observe(hours_obs, hours)
        distinct_df = (
            df.select("message_id")
            .distinct()
            .observe(count_obs, F.count("*").alias("n"))
        )
        ids = stored(distinct_df, "arrived-ids")
        n_ids = count_obs.get["n"]
        # Spark prunes empty stages from the plan, along with their observed metrics.
        return ids, n_ids, set(hours_obs.get["hours"] if n_ids else ())


def _deduplicate_messages(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("message_id")
        .agg(
            F.min(F.struct("first_received_at", *_CONTENT_COLUMNS)).alias("first"),
            F.max("last_received_at").alias("last_received_at"),
            F.sum("n_deliveries").alias("n_deliveries"),
        )
        .select("message_id", "first.*", "last_received_at", "n_deliveries")
    )
