"""Tests for the effects of executor loss: task retries and recomputation of cached data."""

from dataclasses import replace

import pytest
from pyspark import TaskContext

from tallybrook import session
from tallybrook.jobs.loads import LoadReport
from tallybrook.jobs.publishing import publish_numbers
from tallybrook.streaming.deliveries import deduplicated_mean_job
from tests.building import at, append_to_topic, message
from tests.comparing import assert_rows


def with_cache_loss(job):
    def unpersist_before_write(stage):
        def write(batch_df, batch_id):
            stage.write(batch_df.unpersist(blocking=True), batch_id)

        return replace(stage, write=write)

    upstream = job.upstream and with_cache_loss(job.upstream)
    return replace(
        job,
        stages=[unpersist_before_write(stage) for stage in job.stages],
        upstream=upstream,
    )


def test_task_retry_after_write_does_not_publish_duplicates(spark, work):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("crash for the test")

    numbers_df = spark.range(50_000, numPartitions=2).selectExpr(
        "id AS send_id", "1L AS publisher_id", "int(id) AS number"
    )
    topic = work.topic("numbers")
    flaky_df = numbers_df.mapInArrow(fail_first_attempt, numbers_df.schema)
    assert publish_numbers(flaky_df, topic, work.table("refused")) == LoadReport(
        50_000, 0
    )
    counts_df = topic.read().selectExpr(
        "count(*)", "count(DISTINCT origin_id)", "count(DISTINCT message_id)"
    )
    assert_rows(counts_df, [(50_000, 50_000, 50_000)])


def test_recomputed_batch_is_not_double_counted_in_state(work):
    topic = work.topic("numbers")
    table = work.table("means")
    append_to_topic(topic, message(10, 0, key="a"), message(20, 1))
    with_cache_loss(deduplicated_mean_job(topic, table, work.checkpoint)).catch_up()
    append_to_topic(topic, message(10, 2, key="a"), message(60, 3))
    with_cache_loss(deduplicated_mean_job(topic, table, work.checkpoint)).drain()
    assert_rows(table.read(), [(at(0), 3, 30.0)])


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    configured_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or session.get_shared_dir(spark)
    assert configured_dir in session.new_scratch_path(spark, "label")
    assert configured_dir in spark.sparkContext.getCheckpointDir()


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(spark, "label")
