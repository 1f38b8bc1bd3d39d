"""Watermark advancement for closing windows on idle streams.

Spark advances a watermark only when rows arrive, so the last window of an idle topic would stay
open indefinitely. Both approaches here union ticks into the stream: timestamp-only heartbeat
rows that advance the watermark and are filtered out before aggregation.
"""

import json
import uuid
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybrook.functions.times import format_interval, to_micros
from tallybrook.operators.messages import with_processing_time
from tallybrook.sources.storage import ANY_FILE_AGE, StoragePath
from tallybrook.sources.topics import Topic

NO_LATENESS = timedelta(0)
# Spark tracks watermarks with millisecond precision.
WATERMARK_PRECISION = timedelta(milliseconds=1)
# Large enough that data rows cannot advance the watermark; ticks are offset by the same amount.
_WATERMARK_HOLD_DELAY = timedelta(days=365_000)


class DrainClock:
    """Emits ticks on demand to advance a watermark to the max event time or past all open windows.

    ``inputs`` pairs each of a job's topics with its event-time column. ``horizon`` is the longest
    a row can keep a window open, and ``lateness`` is the allowed lateness after a window ends.
    Ticks are stored in the job's checkpoint, so other consumers of the topics never see them.

    If a topic has a batch limit, its unread backlog may contain rows for any window. The clock
    is then held: data rows do not advance the watermark, and a tick advances it once the backlog
    is consumed. The result is the same as processing the backlog in a single batch.
    """

    def __init__(
        self,
        checkpoint: str,
        inputs: Sequence[tuple[Topic, str]],
        horizon: timedelta,
        lateness: timedelta = NO_LATENESS,
    ):
        self._inputs = inputs
        self._horizon = horizon
        self._lateness = lateness
        self._n_watermarks = 0
        self.is_held = any(topic.is_limited for topic, _ in inputs)
        spark = inputs[0][0].spark
        self._notes = StoragePath(spark, checkpoint) / "newest"
        self._folder = (StoragePath(spark, checkpoint) / "ticks").make_folder()
        reader = spark.readStream.schema("input INT, time BIGINT").options(
            **ANY_FILE_AGE
        )
        self._ticks = reader.csv(self._folder.path)

    @property
    def has_progress(self) -> bool:
        """Whether a previous run has saved its progress."""
        return bool(self._notes.names())

    def ticks(self, input_index: int = 0, offset: timedelta = NO_LATENESS) -> DataFrame:
        """Return the stream of ``tick_at`` timestamps for the given input."""
        input_ticks = self._ticks.filter(F.col("input") == input_index)
        return input_ticks.select(
            F.timestamp_micros(F.col("time") + to_micros(offset)).alias("tick_at")
        )

    def watch(self, df: DataFrame, input_index: int = 0) -> DataFrame:
        """Attach an observed metric that reports the input's max event time in each batch."""
        _, time_col = self._inputs[input_index]
        return df.observe(
            f"newest_{input_index}", F.max(F.unix_micros(time_col)).alias("time")
        )

    def watermark(self, df: DataFrame, input_index: int = 0) -> DataFrame:
        """Apply a watermark driven by both the input's event times and this clock's ticks."""
        _, time_col = self._inputs[input_index]
        self._n_watermarks += 1
        hold_delay = _WATERMARK_HOLD_DELAY if self.is_held else NO_LATENESS
        ticks = self.ticks(input_index, hold_delay)
        return _with_ticks(
            self.watch(df, input_index), time_col, ticks, self._lateness + hold_delay
        )

    def save_progress(self, query: StreamingQuery, last_batch_id: int) -> bool:
        """Save each input's max event time through ``last_batch_id`` from a stopped query's progress.

        If a previous run exited without saving, fall back to scanning the topics and return
        False, since the timestamps may then come from unprocessed rows.
        """
        saved_batch_id, max_times = self._saved()
        if last_batch_id <= saved_batch_id:
            return True
        progress_by_batch = {
            p.batchId: p for p in query.recentProgress if "addBatch" in p.durationMs
        }
        is_complete = all(
            batch_id in progress_by_batch
            for batch_id in range(saved_batch_id + 1, last_batch_id + 1)
        )
        for progress in progress_by_batch.values():
            for name, metrics in progress.observedMetrics.items():
                if (
                    name.startswith("newest_")
                    and (event_time := metrics[0]) is not None
                ):
                    input_index = int(name.removeprefix("newest_"))
                    max_times[input_index] = max(
                        event_time, max_times.get(input_index, event_time)
                    )
        max_times = max_times if is_complete else self._read_newest()
        self._notes.add_text(
            f"{last_batch_id:012d}", json.dumps(list(max_times.items()))
        )
        return is_complete

    def advance(self) -> None:
        """Emit a tick at each input's max processed event time, unless already emitted."""
        max_times = self._saved()[1]
        name = "-".join(
            f"{input_index}at{event_time}"
            for input_index, event_time in sorted(max_times.items())
        )
        if max_times and not (self._folder / f"{name}.csv").exists():
            self._add_ticks(max_times, name)

    def close_windows(self) -> None:
        """Advance all inputs past the windows of processed rows, or of the backlog on a first run."""
        if max_times := self._saved()[1] if self.has_progress else self._read_newest():
            offset_micros = to_micros(
                self._horizon + self._lateness + WATERMARK_PRECISION
            )
            self._add_ticks(
                dict.fromkeys(
                    range(len(self._inputs)), max(max_times.values()) + offset_micros
                )
            )

    def restore(self) -> None:
        """Restore per-input watermarks after a restart; Spark checkpoints only their minimum."""
        if self._n_watermarks > 1 and not self.is_held:
            self._add_ticks(self._saved()[1])

    def _saved(self) -> tuple[int, dict[int, int]]:
        if not (batch_files := self._notes.names()):
            return -1, {}
        return int(batch_files[-1]), dict(
            json.loads((self._notes / batch_files[-1]).read_text())
        )

    def _read_newest(self) -> dict[int, int]:
        max_time_dfs = (
            topic.read().agg(F.unix_micros(F.max(time_col)))
            for topic, time_col in self._inputs
        )
        max_times = enumerate(df.first()[0] for df in max_time_dfs)
        return {
            input_index: event_time
            for input_index, event_time in max_times
            if event_time is not None
        }

    def _add_ticks(self, tick_times: dict[int, int], name: str | None = None) -> None:
        lines = "".join(
            f"{input_index},{tick_time}\n"
            for input_index, tick_time in tick_times.items()
        )
        self._folder.add_text(f"{name or uuid.uuid4().hex}.csv", lines)


def with_processing_time_watermark(df: DataFrame) -> DataFrame:
    """Add ``processed_at`` with a watermark that advances even while the stream is idle."""
    rate_reader = df.sparkSession.readStream.format("rate").options(
        rowsPerSecond=1, numPartitions=1
    )
    ticks = rate_reader.load().select(F.current_timestamp().alias("tick_at"))
    return _with_ticks(with_processing_time(df), "processed_at", ticks, NO_LATENESS)


def _with_ticks(
    df: DataFrame, time_col: str, ticks: DataFrame, lateness: timedelta
) -> DataFrame:
    combined = df.unionByName(
        ticks.withColumn(time_col, F.col("tick_at")), allowMissingColumns=True
    )
    # The filter must reference the event-time column, or Spark would push it below the watermark.
    is_tick = F.col(time_col).eqNullSafe(F.col("tick_at"))
    return (
        combined.withWatermark(time_col, format_interval(lateness))
        .filter(~is_tick)
        .drop("tick_at")
    )
