"""Queries that stream the backlog of ``number_messages`` through a windowed job."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.functions.times import MINUTE
from tallybrook.operators.messages import valid_numbers
from tallybrook.operators.windows import window_means
from tallybrook.plans.shared_sql import DECODED, MINUTE_MEANS, NUMBERS, TEXT_NUMBERS
from tallybrook.plans.workspace import Workspace
from tallybrook.sources.dataset import as_topic
from tallybrook.sources.tables import Table
from tallybrook.sources.topics import Topic
from tallybrook.streaming import deliveries, means, monitors
from tallybrook.streaming.runner import StreamJob

# The ``received_at`` timestamp at which processing switches from batch to streaming.
CUTOVER_TIME = datetime(2024, 1, 31, tzinfo=UTC)


def _open_topic(spark: SparkSession, data_dir: str) -> Topic:
    return as_topic(spark, data_dir, "number_messages")


def _drain_and_read(
    spark: SparkSession,
    data_dir: str,
    label: str,
    job_factory: Callable[[Topic, Table, str], StreamJob],
) -> DataFrame:
    workspace = Workspace(spark, label)
    table = workspace.table("result")
    job_factory(_open_topic(spark, data_dir), table, workspace.checkpoint).drain()
    return table.read()


STORED_MEANS_SQL = f"SELECT mean FROM {MINUTE_MEANS}"


def stream_minute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append per-minute means, windowed by arrival time, to a table and return its contents."""
    workspace = Workspace(spark, "stream_minute_mean")
    table = workspace.table("means")
    quarantine = workspace.table("quarantine")
    means.minute_mean_job(
        _open_topic(spark, data_dir), table, quarantine, workspace.checkpoint
    ).drain()
    return table.read()


def stream_minute_mean_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute means in processing time, blocking until the open window closes."""
    workspace = Workspace(spark, "stream_minute_mean_live")
    table = workspace.table("means")
    quarantine = workspace.table("quarantine")
    job = means.live_mean_job(
        _open_topic(spark, data_dir), table, quarantine, workspace.checkpoint
    )
    means.stop_after_open_window(job.start(every=MINUTE / 30))
    return table.read()


CLOSED_MINUTES_SQL = f"""
    SELECT * FROM {MINUTE_MEANS} QUALIFY window_start < max(window_start) OVER ()
"""


def watermark_emit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up without draining and return only the windows closed by the watermark."""
    workspace = Workspace(spark, "watermark_emit")
    topic = _open_topic(spark, data_dir)
    table = workspace.table("means")
    means.window_mean_job(topic, table, workspace.checkpoint).catch_up()
    return table.read().drop("window_end")


OPEN_MINUTES_SQL = f"""
    SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end
    FROM {MINUTE_MEANS} QUALIFY window_start = max(window_start) OVER ()
"""


def discard_fired_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open window left in the state store after emitted windows are evicted."""
    workspace = Workspace(spark, "discard_fired_windows")
    means.window_mean_job(
        _open_topic(spark, data_dir), workspace.table("means"), workspace.checkpoint
    ).catch_up()
    return means.read_open_windows(spark, workspace.checkpoint)


SHARED_TABLE_SQL = f"""
    SELECT window_start, mean,
           IF(window_start < TIMESTAMP '2024-01-31', 'batch', 'stream') AS written_by
    FROM {MINUTE_MEANS}
"""


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table with a standard batch write, then append to it from a stream."""
    workspace = Workspace(spark, "table_append")
    topic = _open_topic(spark, data_dir)
    table = workspace.table("means")

    def get_output_columns(written_by: str) -> list:
        return ["window_start", "mean", F.lit(written_by).alias("written_by")]

    history_df = valid_numbers(topic.read().filter(F.col("received_at") < CUTOVER_TIME))
    backfill_df = window_means(history_df, "received_at").select(
        *get_output_columns("batch")
    )
    backfill_df.write.saveAsTable(table.name, format="parquet", path=table.location)
    means.window_mean_job(
        topic,
        table,
        workspace.checkpoint,
        since=CUTOVER_TIME,
        columns=get_output_columns("stream"),
    ).drain()
    return table.read()


SLIDING_MEANS_SQL = f"""
    SELECT start AS window_start, start + INTERVAL 5 MINUTES AS window_end, count(*) AS n,
           avg(number) AS mean
    FROM (SELECT number, window_start - to_minutes(unnest(range(5))) AS start FROM {NUMBERS})
    GROUP BY ALL
"""


def stream_sliding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means over five-minute windows that slide every minute."""
    job_factory = partial(means.window_mean_job, length=5 * MINUTE, every=MINUTE)
    return _drain_and_read(spark, data_dir, "stream_sliding_mean", job_factory)


DEDUPLICATED_MEANS_SQL = f"""
    SELECT date_trunc('minute', received_at) AS window_start, count(*) AS n, avg(number) AS mean
    FROM (SELECT * FROM {DECODED}
          QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1)
    WHERE number IS NOT NULL GROUP BY ALL
"""


def stream_deduplicated_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute means after deduplicating redelivered messages."""
    return _drain_and_read(
        spark, data_dir, "stream_deduplicated_mean", deliveries.deduplicated_mean_job
    )


PUBLISHER_MEANS_SQL = f"""
    SELECT publisher_id, window_start, count(*) AS n, avg(number) AS mean,
           min(number) AS min_number, max(number) AS max_number
    FROM {NUMBERS} GROUP BY ALL
"""


def stream_publisher_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's per-minute mean and range to show its effect on the overall mean."""
    return _drain_and_read(
        spark, data_dir, "stream_publisher_mean", monitors.publisher_mean_job
    )


SESSIONS_SQL = f"""
    WITH instants AS (
        SELECT publisher_id, received_at, count(*) AS n, sum(number) AS total,
               received_at - lag(received_at) OVER (PARTITION BY publisher_id ORDER BY received_at)
                   AS pause
        FROM {NUMBERS} WHERE publisher_id IS NOT NULL GROUP BY publisher_id, received_at)
    SELECT publisher_id, min(received_at) AS session_start, max(received_at) AS session_end,
           sum(n)::BIGINT AS n, sum(total) / sum(n) AS mean
    FROM (SELECT *, sum(IF(pause > INTERVAL 60 SECONDS, 1, 0))
                    OVER (PARTITION BY publisher_id ORDER BY received_at) AS session
          FROM instants)
    GROUP BY publisher_id, session
"""


def stream_publisher_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize messages by publisher and return each session's bounds, count and mean."""
    return _drain_and_read(
        spark, data_dir, "stream_publisher_sessions", monitors.session_job
    )


ALERTS_SQL = f"""
    SELECT *, (mean - 49.5) / sqrt(833.25 / n) AS z_score FROM {MINUTE_MEANS} WHERE abs(z_score) > 4
"""


def stream_mean_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes whose mean is more than four standard errors from the expected mean."""
    return _drain_and_read(spark, data_dir, "stream_mean_alerts", monitors.alert_job)


def stream_distinct_messages_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and approximate distinct messages and publishers per minute."""
    return _drain_and_read(
        spark, data_dir, "stream_distinct_messages", monitors.distinct_estimate_job
    )


TOPIC_COMPARISON_SQL = f"""
    SELECT window_start, coalesce(protos.n, 0) AS n_proto, protos.mean AS mean_proto,
           coalesce(texts.n, 0) AS n_text, texts.mean AS mean_text
    FROM {MINUTE_MEANS} protos
    FULL JOIN (SELECT window_start, count(*) AS n, avg(number) AS mean
               FROM {TEXT_NUMBERS} GROUP BY ALL) texts USING (window_start)
"""


def stream_topic_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the per-minute means of the protobuf and text topics."""
    text_topic = as_topic(spark, data_dir, "text_messages")

    def build_job(proto_topic: Topic, table: Table, checkpoint: str) -> StreamJob:
        return monitors.comparison_job(proto_topic, text_topic, table, checkpoint)

    return _drain_and_read(spark, data_dir, "stream_topic_comparison", build_job)
