"""The :class:`StreamJob` handle returned by every streaming job, and its execution modes."""

from __future__ import annotations

import json
import logging
import threading
import time
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from datetime import timedelta
from enum import Enum, auto
from functools import cache
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tallybrook.functions.times import format_interval
from tallybrook.session import (
    cap_size_setting,
    is_local,
    overridden,
    shuffle_width,
    small_split_settings,
)
from tallybrook.sources.storage import StoragePath
from tallybrook.sources.tables import TableAppender
from tallybrook.sources.topics import Topic
from tallybrook.streaming.clocks import DrainClock

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = timedelta(seconds=5)

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_KEYED_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # This metric costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions locally to avoid shuffling every row of a hot key to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_LOCAL_MODE_SETTINGS = {
    # On a local filesystem, the default manager spawns subprocesses for every file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# Without this, a writer that caches a small aggregate writes one file per shuffle partition.
_CACHE_COALESCE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_START_LOCK = threading.Lock()
# Retain enough progress updates to cover every batch of a large backlog.
_PROGRESS_RETENTION_SETTINGS = {"spark.sql.streaming.numRecentProgressUpdates": "5000"}
_STEP_LIMIT_MESSAGE = "the requested steps are done"


class StateSize(Enum):
    """How much state a stage keeps between micro-batches."""

    NONE = auto()
    PER_WINDOW = auto()
    PER_KEY = auto()


@dataclass(frozen=True)
class BatchId:
    """A micro-batch identifier that is unique across jobs and stable across replays."""

    writer: str
    number: int

    def __str__(self) -> str:
        return f"{self.writer}-{self.number}"


BatchWriter = Callable[[DataFrame, BatchId], object]


def make_append_writer(sink: TableAppender | Topic) -> BatchWriter:
    """Return a writer that appends each batch to a table or topic exactly once."""
    return lambda batch_df, batch_id: sink.append(batch_df, str(batch_id))


@dataclass(frozen=True)
class Stage:
    """A single streaming query. ``write`` must be idempotent, since batches can be replayed."""

    name: str
    rows: DataFrame
    write: BatchWriter
    state: StateSize = StateSize.NONE
    output_mode: str = "append"
    max_batches: int | None = None


@dataclass(frozen=True)
class StreamJob:
    """A set of stages that run concurrently and checkpoint under one directory.

    A job rebuilt with the same checkpoint resumes where the previous one stopped. ``upstream``
    produces this job's input and is run with it; ``is_limited`` indicates that it has a batch
    limit. ``file_cost`` is the estimated cost in bytes of opening a file, used when packing files
    into partitions; with Spark's default a task reads at most 32 files, however small they are.
    """

    checkpoint: str
    stages: Sequence[Stage]
    clock: DrainClock | None = None
    upstream: StreamJob | None = None
    is_limited: bool = False
    file_cost: int | None = None

    def fed_by(self, stage: Stage, topic: Topic) -> StreamJob:
        """Return a copy with an upstream stage that reads ``topic`` and writes this job's input."""
        upstream = StreamJob(self.checkpoint, [stage])
        return replace(self, upstream=upstream, is_limited=topic.is_limited)

    def catch_up(self) -> int:
        """Process all available data and stop. Open windows remain in the checkpoint.

        Logs and returns the number of late rows dropped by the watermark. Spark counts them
        after partial aggregation, so one row may represent many messages.
        """
        if self.upstream:
            self.upstream.catch_up()
        if self.clock:
            self.clock.restore()
        n_late = self._run_available()
        if self.clock and self.clock.is_held:
            self.clock.advance()
            n_late += self._run_available()
        return n_late

    def drain(self) -> int:
        """Like :meth:`catch_up`, but also close every open window.

        Use this after the publishers have stopped. The job can be resumed afterwards, but rows
        for the closed windows are then treated as late.
        """
        n_late = 0
        if self.upstream:
            self.upstream.catch_up()
        if self.clock:
            if self.clock.is_held or self.clock.has_progress:
                n_late = self._run_available()
            self.clock.close_windows()
        return n_late + self._run_available()

    def take_steps(self, max_batches: int) -> None:
        """Process at most ``max_batches`` batches of the backlog, leaving the rest for a later run."""
        if self.upstream:
            return self.upstream.take_steps(max_batches)
        stages = [replace(stage, max_batches=max_batches) for stage in self.stages]
        try:
            replace(self, stages=stages)._run_available()
        except StreamingQueryException as error:
            if _STEP_LIMIT_MESSAGE not in str(error):
                raise

    def start(self, every: timedelta = DEFAULT_TRIGGER) -> list[StreamingQuery]:
        """Run in the background until the returned queries are stopped.

        Unlike the other execution modes, this does not override the session's input split size.
        """
        if self._needs_pauses():
            raise ValueError(
                "windows over a topic with a batch limit need run(), not start()"
            )
        if self.clock:
            self.clock.restore()
        upstream_queries = self.upstream.start(every) if self.upstream else []
        return self._start({"processingTime": format_interval(every)}, upstream_queries)

    def run(self, every: timedelta = DEFAULT_TRIGGER) -> None:
        """Run until the job fails or is interrupted."""
        while self._needs_pauses():
            self.catch_up()
            time.sleep(every.total_seconds())
        with self._reading():
            await_all(self.start(every))

    def _needs_pauses(self) -> bool:
        """Return whether windows may close only between runs, once the backlog is empty."""
        return self.is_limited or bool(self.clock and self.clock.is_held)

    def _reading(self) -> AbstractContextManager:
        """Override read settings for a whole run; sources use the session config, not the query's."""
        spark = self.stages[0].rows.sparkSession
        # Spark re-lists backlog files before reading them, by default with one task per file.
        settings = {_LISTING_PARALLELISM_KEY: str(shuffle_width(spark))}
        if any(stage.state is StateSize.PER_KEY for stage in self.stages):
            # Each task pre-aggregates its whole split; for sessions that means one group per row.
            settings |= small_split_settings(spark)
        if self.file_cost:
            settings |= cap_size_setting(
                spark, "spark.sql.files.openCostInBytes", self.file_cost
            )
        return overridden(spark, settings)

    def _run_available(self) -> int:
        with self._reading(), overridden(
            self.stages[0].rows.sparkSession, _PROGRESS_RETENTION_SETTINGS
        ):
            queries = self._start({"availableNow": True})
            try:
                n_late = await_all(queries)
            finally:
                is_progress_complete = self._save_progress(queries[0])
        return n_late if is_progress_complete else n_late + self._run_available()

    def _save_progress(self, query: StreamingQuery) -> bool:
        if not self.clock:
            return True
        stage = self.stages[0]
        commits_dir = (
            StoragePath(stage.rows.sparkSession, self.checkpoint)
            / stage.name
            / "commits"
        )
        return self.clock.save_progress(
            query, max(map(int, commits_dir.names()), default=-1)
        )

    def _start(
        self, trigger: dict, active_queries: Sequence[StreamingQuery] = ()
    ) -> list[StreamingQuery]:
        queries = list(active_queries)
        try:
            for stage in self.stages:
                queries.append(_start_stage(stage, self.checkpoint, trigger))
        except BaseException:
            stop_all(queries)
            raise
        return queries


def await_all(queries: Sequence[StreamingQuery]) -> int:
    """Wait for all queries to terminate and return the number of late rows they dropped.

    If one fails, stop the others and raise its error.
    """
    active_queries, last_batch_ids, n_late = (
        list(queries),
        dict.fromkeys(queries, -1),
        0,
    )
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
            for query in queries:
                for progress in _progress_after(query, last_batch_ids[query]):
                    last_batch_ids[query] = progress.batchId
                    if n_dropped := sum(
                        op.numRowsDroppedByWatermark for op in progress.stateOperators
                    ):
                        log.warning(
                            "batch %d dropped %d rows as late",
                            progress.batchId,
                            n_dropped,
                        )
                        n_late += n_dropped
    finally:
        stop_all(active_queries)
    return n_late


def _progress_after(
    query: StreamingQuery, batch_id: int
) -> list[StreamingQueryProgress]:
    """Return progress updates after ``batch_id``, excluding idle updates for batches not yet run."""
    latest = query.lastProgress
    if not latest or not latest.stateOperators:
        return []
    updates = [latest] if latest.batchId <= batch_id + 1 else query.recentProgress
    return [p for p in updates if p.batchId > batch_id and "addBatch" in p.durationMs]


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.stop()


def _start_stage(stage: Stage, checkpoint: str, trigger: dict) -> StreamingQuery:
    spark = stage.rows.sparkSession
    checkpoint_dir = StoragePath(spark, checkpoint) / stage.name
    batch_counter = count()

    @cache
    def get_query_id() -> str:
        return json.loads((checkpoint_dir / "metadata").read_text())["id"]

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        stage.write(batch_df, BatchId(get_query_id(), batch_number))
        log.info("stage %s stored batch %d", stage.name, batch_number)

    def write_stateful_batch(batch_df: DataFrame, batch_number: int) -> None:
        # State is committed as a batch is computed, so the batch must be fully materialized even
        # when the writer skips it as a replay. Caching avoids recomputing it in the writer.
        batch_df.persist()
        try:
            if batch_df.count():
                write_batch(batch_df, batch_number)
        finally:
            batch_df.unpersist()

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Failing the next batch is the only way to stop a query exactly at a batch boundary.
        if next(batch_counter) == stage.max_batches:
            raise InterruptedError(_STEP_LIMIT_MESSAGE)
        (write_batch if stage.state is StateSize.NONE else write_stateful_batch)(
            batch_df, batch_number
        )

    writer = stage.rows.writeStream.outputMode(stage.output_mode).foreachBatch(
        process_batch
    )
    # A query copies the session config when it starts.
    with _START_LOCK, overridden(spark, _stage_settings(spark, stage.state)):
        return (
            writer.option("checkpointLocation", checkpoint_dir.path)
            .trigger(**trigger)
            .start()
        )


def _stage_settings(spark: SparkSession, state_size: StateSize) -> dict[str, str]:
    n_partitions = shuffle_width(spark)
    settings = _CACHE_COALESCE_SETTINGS | (
        _LOCAL_MODE_SETTINGS if is_local(spark) else {}
    )
    if state_size is StateSize.PER_KEY:
        settings |= _KEYED_STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(n_partitions)
        }
    elif state_size is StateSize.PER_WINDOW:
        # Use few partitions: only one partial aggregate per task and window is shuffled, while
        # every state partition writes a checkpoint file in every batch.
        settings["spark.sql.shuffle.partitions"] = str(max(2, n_partitions // 16))
    return settings
