"""Message delivery queries: lag, backlog, audits, reconciliation and archiving."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.functions.times import HOUR, truncate
from tallybrook.jobs.archive import MessageArchive
from tallybrook.operators import deliveries, estimates
from tallybrook.plans.shared_sql import DECODED, DELIVERIES, TEXT_DELIVERIES
from tallybrook.plans.workspace import Workspace
from tallybrook.sources.dataset import as_topic, read_table
from tallybrook.streaming.deliveries import overdue_job

LAG_PERCENTILES = (50, 90, 95, 99)
# The ``received_at`` timestamps that split the topic into consecutive batches.
LOAD_BOUNDARIES = (
    datetime(2024, 1, 30, 23, tzinfo=UTC),
    datetime(2024, 1, 31, 1, tzinfo=UTC),
)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "number_messages")


LATENESS_LOSS_SQL = f"""
    SELECT allowance_seconds, count(window_end) AS n_lost, count(DISTINCT window_end) AS n_windows,
           n_lost / nullif((SELECT count(*) FROM number_messages), 0) AS lost_share
    FROM (SELECT unnest([0, 10, 60, 600, 3600]) AS allowance_seconds)
    LEFT JOIN (SELECT *, date_trunc('minute', published_at) + INTERVAL 1 MINUTE AS window_end
               FROM {DELIVERIES}) ON received_at >= window_end + to_seconds(allowance_seconds)
    GROUP BY allowance_seconds
"""


def lateness_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries that publish-time windows would drop at five allowed lateness settings."""
    return deliveries.loss_by_allowed_lateness(_read_messages(spark, data_dir))


def delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of delivery lag per publish hour."""
    lag_df = deliveries.with_lag(_read_messages(spark, data_dir))
    lag_with_hour_df = lag_df.withColumn("hour_start", truncate("published_at", HOUR))
    return estimates.estimate_percentiles(
        lag_with_hour_df, "hour_start", "lag_ms", LAG_PERCENTILES
    )


BACKLOG_SQL = f"""
    SELECT checked_at, count(*) AS n_waiting, min(published_at) AS oldest_published_at
    FROM (SELECT *, unnest(generate_series(date_trunc('minute', published_at), received_at,
                                           INTERVAL 1 MINUTE)) AS checked_at
          FROM (SELECT DISTINCT ON (message_id) * FROM {DELIVERIES} ORDER BY received_at))
    WHERE published_at <= checked_at AND received_at > checked_at GROUP BY ALL
"""


def subscription_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog size and oldest pending publish time at each minute boundary."""
    return deliveries.backlog_by_minute(_read_messages(spark, data_dir))


PUBLISHER_AUDIT_SQL = f"""
    SELECT publisher_id, count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages,
           count(*) - count(number) AS n_invalid,
           count(*) FILTER (number < 0 OR number > 99) AS n_out_of_range,
           count(DISTINCT number) AS distinct_numbers
    FROM {DECODED} GROUP BY ALL
"""


def publisher_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each publisher for redeliveries, invalid payloads and out-of-range or stuck values."""
    return deliveries.audit_publishers(_read_messages(spark, data_dir))


RECONCILIATION_SQL = """
    SELECT message_id, coalesce(sent, 0) AS n_receipts, coalesce(received, 0) AS n_deliveries,
           CASE WHEN received IS NULL THEN 'lost' WHEN sent IS NULL THEN 'no_receipt'
                WHEN received > 1 THEN 'redelivered' ELSE 'several_receipts' END AS finding
    FROM (SELECT message_id, count(*) AS sent FROM publish_receipts
          WHERE message_id IS NOT NULL GROUP BY ALL)
    FULL JOIN (SELECT message_id, count(*) AS received FROM text_messages GROUP BY ALL)
        USING (message_id)
    WHERE n_receipts != 1 OR n_deliveries != 1
"""


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text messages that were lost or redelivered, or have missing or duplicate receipts."""
    receipts_df = read_table(spark, data_dir, "publish_receipts")
    return deliveries.reconcile(
        receipts_df, read_table(spark, data_dir, "text_messages")
    )


PUBLISH_FAILURES_SQL = """
    SELECT * FROM (
        SELECT publisher_id, count(*) AS n_attempts, count(*) - count(message_id) AS n_failed,
               n_failed / n_attempts AS failed_share,
               make_timestamp(epoch_us(max(sent_at) FILTER (message_id IS NULL))) AS last_failed_at
        FROM publish_receipts GROUP BY publisher_id)
    LEFT JOIN (
        SELECT DISTINCT ON (publisher_id) publisher_id, error_text AS main_cause
        FROM publish_receipts WHERE message_id IS NULL AND error_text IS NOT NULL
        GROUP BY publisher_id, error_text ORDER BY count(*) DESC, error_text) USING (publisher_id)
"""


def publish_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each publisher's failed publish attempts, which never appear in delivery data."""
    return deliveries.failures_by_publisher(
        read_table(spark, data_dir, "publish_receipts")
    )


OVERDUE_SQL = f"""
    SELECT * FROM (SELECT receipt_id, publisher_id, message_id,
                          make_timestamp(epoch_us(sent_at)) + INTERVAL 10 MINUTES AS deadline
                   FROM publish_receipts WHERE message_id IS NOT NULL) sent
    ANTI JOIN (SELECT message_id, min(received_at) AS first_received_at
               FROM {TEXT_DELIVERIES} GROUP BY ALL) received
        ON sent.message_id = received.message_id AND first_received_at <= deadline
"""


def stream_overdue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publish receipts whose text message was not received within ten minutes."""
    workspace = Workspace(spark, "stream_overdue_messages")
    table = workspace.table("overdue")
    receipts_topic = as_topic(spark, data_dir, "publish_receipts")
    messages_topic = as_topic(spark, data_dir, "text_messages")
    overdue_job(receipts_topic, messages_topic, table, workspace.checkpoint).drain()
    return table.read()


ARCHIVE_SQL = f"""
    SELECT message_id, publisher_id, published_at, hex(payload) AS payload_hex,
           received_at AS first_received_at, max(received_at) OVER message AS last_received_at,
           count(*) OVER message AS n_deliveries
    FROM {DELIVERIES} WINDOW message AS (PARTITION BY message_id)
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
"""


def message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three batches of deliveries into an archive with one row per message."""
    archive = MessageArchive(spark, Workspace(spark, "message_archive").path("archive"))
    for batch_id, batch_df in enumerate(
        deliveries.split_into_loads(_read_messages(spark, data_dir), LOAD_BOUNDARIES)
    ):
        archive.merge(batch_df, f"load-{batch_id}")
    messages_df = archive.read().withColumn("payload", F.hex("payload"))
    return messages_df.withColumnRenamed("payload", "payload_hex")
