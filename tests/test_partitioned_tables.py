"""Tests for appending to and compacting externally created partitioned tables."""

import os

import pytest

from tallybrook.jobs.compaction import compact_table
from tallybrook.jobs.loads import load_records
from tallybrook.sources.storage import StoragePath
from tallybrook.sources.tables import Table
from tallybrook.streaming.transfer import load_job
from tests.building import append_to_topic, make_df, january_date
from tests.comparing import assert_rows
from tests.crashing import crash_after

SCHEMA_JSON = """{"fields": [
    {"name": "day", "type": "DATE", "mode": "REQUIRED"}, {"name": "writer", "type": "STRING"}]}"""
SCHEMA_DDL = "writer STRING, day DATE"


def create_existing_table(work, df, partition_by, **options):
    table = work.table("records")
    df.write.saveAsTable(
        table.name, partitionBy=partition_by, path=table.location, **options
    )
    return table


@pytest.mark.parametrize(
    "options", [{"format": "parquet"}, {"format": "csv", "sep": "|"}]
)
def test_batch_and_streaming_writes_to_same_table_recover_from_crashes(
    spark, work, options
):
    existing_rows = [("old", january_date(1))]
    batch_rows = [("batch", january_date(day)) for day in (1, 1, 2, 3)]
    stream_rows = [("stream", january_date(day)) for day in (2, 4)]
    table = create_existing_table(
        work, make_df(spark, SCHEMA_DDL, existing_rows), "day", **options
    )
    quarantine = work.table("quarantine")
    topic = work.topic("feed", SCHEMA_DDL)

    def run_batch_load():
        batch_df = make_df(spark, SCHEMA_DDL, [*batch_rows, ("batch", None)])
        load_records(batch_df, SCHEMA_JSON, table, quarantine, "only")

    def run_streaming_load():
        load_job(
            topic.stream(), SCHEMA_JSON, table, quarantine, work.checkpoint
        ).catch_up()

    with crash_after(StoragePath, "rename", when=lambda path, _: "day=" in path.path):
        run_batch_load()
    append_to_topic(topic, *stream_rows, ("stream", None))
    with crash_after(Table, "add_partitions"):
        run_streaming_load()
    run_batch_load()
    run_streaming_load()

    assert_rows(table.read(), existing_rows + batch_rows + stream_rows)
    assert_rows(quarantine.read(), [(None, "batch", "day"), (None, "stream", "day")])
    partition_df = spark.read.load(
        f"{table.location}/day=2024-01-02", schema="writer STRING", **options
    )
    assert_rows(partition_df, [("batch",), ("stream",)])


def test_existing_partitioned_directory_is_registered_in_catalog(spark, work):
    table = work.table("records")
    rows = [("old", january_date(1)), ("new", january_date(2))]
    make_df(spark, SCHEMA_DDL, rows[:1]).write.partitionBy("day").parquet(
        table.location
    )
    load_records(
        make_df(spark, SCHEMA_DDL, rows[1:]),
        SCHEMA_JSON,
        table,
        work.table("quarantine"),
    )
    assert_rows(table.read(), rows)
    assert_rows(spark.read.parquet(table.location), rows)


def test_compaction_resumes_after_crash_and_allows_later_appends(spark, work):
    kinds = ["it's 100%/odd", None]
    rows = [
        (n, kind, january_date(day)) for n, kind in enumerate(kinds) for day in (1, 2)
    ]
    df = make_df(spark, "n INT, kind STRING, day DATE", rows)
    existing_rows = [(9, "compact", january_date(1))]
    table = create_existing_table(
        work, make_df(spark, df.schema.toDDL(), existing_rows), ["kind", "day"]
    )
    original_files = table.read().inputFiles()
    for _ in range(3):
        table.appender(df.schema).append(df)

    with crash_after(Table, "switch_partition"):
        compact_table(table)
    assert_rows(table.read(), existing_rows + rows * 3)
    assert (len(compact_table(table)), compact_table(table)) == (3, [])
    assert (
        len(table.read().inputFiles()) == 5
        and original_files[0] in table.read().inputFiles()
    )

    table.appender(df.schema).append(df)
    assert_rows(table.read(), existing_rows + rows * 4)


def test_large_partition_is_compacted_to_target_file_size(spark, work):
    df = spark.range(30_000, numPartitions=24).selectExpr(
        "md5(string(id)) text", "1 AS part"
    )
    table = create_existing_table(work, df, "part")

    def get_file_sizes():
        return [
            os.path.getsize(path.removeprefix("file:"))
            for path in table.read().inputFiles()
        ]

    target_bytes = sum(get_file_sizes()) // 5 + 1
    compact_table(table, target_bytes)
    assert len(get_file_sizes()) == 5 and max(get_file_sizes()) < 1.2 * target_bytes
    assert table.read().exceptAll(df).isEmpty() and table.read().count() == 30_000
