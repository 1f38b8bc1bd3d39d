"""Collect input and shuffle record counts for Spark jobs."""

import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def counted_rows(spark):
    """Yield a counter of rows ``read`` and ``shuffled`` by the block's jobs, populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    row_counts = Counter()
    sc.addJobTag(tag)
    try:
        yield row_counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long-running session, skipped stages are quickly evicted from the status store.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            row_counts.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )
