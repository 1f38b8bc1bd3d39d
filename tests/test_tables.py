from pathlib import Path

import pytest

from tallybrook.jobs.loads import LoadReport, load_records
from tallybrook.sources import versioned
from tallybrook.sources.schemas import is_incomplete, parse_schema
from tallybrook.sources.storage import StoragePath
from tallybrook.sources.tables import Table
from tests.building import make_df
from tests.comparing import assert_rows
from tests.crashing import crash_after

SCHEMA_JSON = """{"fields": [
    {"name": "key", "type": "STRING", "mode": "REQUIRED"}, {"name": "n", "type": "INT64"}]}"""
SCHEMA_DDL = "key STRING, n BIGINT"


@pytest.mark.parametrize(
    "fields",
    [
        "",
        '{"name": "a", "type": "COLOUR"}',
        '{"name": "a", "type": "DATE", "mode": "OFTEN"}',
        '{"name": "a", "type": "DATE"}, {"name": "A", "type": "DATE"}',
    ],
)
def test_invalid_schemas_are_rejected(fields):
    with pytest.raises(ValueError):
        parse_schema(f'{{"fields": [{fields}]}}')


def test_loads_preserve_existing_rows_and_quarantine_incomplete_records(spark, work):
    table = work.table("records")
    quarantine = work.table("quarantine")

    def load(rows, load_id):
        return load_records(
            make_df(spark, SCHEMA_DDL, rows), SCHEMA_JSON, table, quarantine, load_id
        )

    assert load([("a", 1), ("a", 1)], "first") == LoadReport(2, 0)
    assert load([("", None), (None, 2)], "second") == LoadReport(1, 1)
    assert load([("", None), (None, 2)], "second") == LoadReport(None, None)
    assert_rows(table.read(), [("a", 1), ("a", 1), ("", None)])
    assert_rows(quarantine.read(), [(None, 2, "key")])


def test_table_supports_custom_database_and_location(spark, tmp_path):
    spark.sql(f"CREATE DATABASE under_test LOCATION '{tmp_path}/data base'")
    df = make_df(spark, SCHEMA_DDL, [("a", 1)])
    schema = parse_schema(SCHEMA_JSON)
    managed_table = Table(spark, "under_test.managed")
    external_table = Table(spark, "under_test.placed", f"{tmp_path}/100% mine")
    for table in (managed_table, external_table):
        table.appender(schema).append(df)
        assert_rows(table.read(), [("a", 1)])


def test_null_in_required_field_fails_entire_append(spark, work):
    table = work.table("records")
    appender = table.appender(parse_schema(SCHEMA_JSON))
    with pytest.raises(Exception, match="required field key is null"):
        appender.append(make_df(spark, SCHEMA_DDL, [("a", 1), (None, 2)]))
    assert_rows(table.read(), [])


def test_retry_completes_partially_committed_append(spark, work):
    table = work.table("records")
    rows = [(str(n), n) for n in range(9)]
    empty_writer = make_df(spark, SCHEMA_DDL, []).write.option("maxRecordsPerFile", 3)
    empty_writer.saveAsTable(table.name, path=table.location)
    appender = table.appender(parse_schema(SCHEMA_JSON))
    df = make_df(spark, SCHEMA_DDL, rows).repartition(3)
    with crash_after(
        StoragePath, "rename", when=lambda path, _: path.path.endswith(".parquet")
    ):
        appender.append(df, "only")
    appender.append(df, "only")
    assert_rows(table.read(), rows)
    assert_rows(spark.read.parquet(table.location), rows)


def test_table_created_by_appender_commits_load_in_single_rename(spark, work):
    table = work.table("records")
    rows = [(str(n), n) for n in range(9)]
    appender = table.appender(parse_schema(SCHEMA_JSON))
    with crash_after(StoragePath, "rename"):
        appender.append(make_df(spark, SCHEMA_DDL, rows).repartition(3))
    spark.catalog.refreshTable(table.name)
    assert_rows(table.read(), rows)
    assert_rows(spark.read.parquet(table.location).drop("load"), rows)


def test_incomplete_record_filter_is_pushed_down(spark, work, capsys):
    make_df(spark, SCHEMA_DDL, [("a", 1)]).write.parquet(work.path("records"))
    predicate = is_incomplete(parse_schema(SCHEMA_JSON))
    spark.read.parquet(work.path("records")).filter(predicate).explain()
    assert "PushedFilters: [IsNull(key)]" in capsys.readouterr().out


def test_appender_rejects_schema_mismatch_and_bucketed_tables(spark, work):
    schema = parse_schema(SCHEMA_JSON)
    mismatched_table = work.table("columns")
    bucketed_table = work.table("bucketed")
    spark.range(1).write.saveAsTable(
        mismatched_table.name, path=mismatched_table.location
    )
    bucketed_writer = make_df(spark, SCHEMA_DDL, []).write.bucketBy(2, "key")
    bucketed_writer.saveAsTable(bucketed_table.name, path=bucketed_table.location)
    with pytest.raises(ValueError, match="has the columns"):
        mismatched_table.appender(schema)
    with pytest.raises(ValueError, match="without buckets"):
        bucketed_table.appender(schema)


@pytest.fixture
def numbers(spark, work):
    table = work.versioned_table("numbers").create_if_missing(SCHEMA_DDL, "n div 10")
    table.replace(
        make_df(spark, SCHEMA_DDL, [("a", 1), ("b", 2), ("c", 11), ("d", None)])
    )
    return table


def test_upsert_rewrites_only_affected_partitions(spark, numbers):
    snapshot_df = numbers.read()
    unaffected_files = numbers.read(["1", "none"]).inputFiles()
    numbers.upsert(make_df(spark, SCHEMA_DDL, [("z", 2), ("y", 25)]), ["n"])
    assert_rows(numbers.read(), [("a", 1), ("z", 2), ("c", 11), ("y", 25), ("d", None)])
    assert numbers.read(["1", "none"]).inputFiles() == unaffected_files
    assert_rows(snapshot_df, [("a", 1), ("b", 2), ("c", 11), ("d", None)])
    assert numbers.superseded_folders(keep_versions=2) == []
    assert [
        Path(path).name for path in numbers.superseded_folders(keep_versions=1)
    ] == ["part=0"]


def test_patches_write_only_changed_rows_until_compaction(spark, numbers, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PATCHES", 2)
    files_before = set(numbers.read().inputFiles())
    for rows in ([("z", 2), ("y", 25)], [("x", 2)]):
        numbers.patch(make_df(spark, SCHEMA_DDL, rows), ["n"])
    assert_rows(numbers.read(["0", "2"]), [("a", 1), ("x", 2), ("y", 25)])
    assert (
        spark.read.parquet(*set(numbers.read().inputFiles()) - files_before).count()
        == 3
    )
    assert numbers.superseded_folders(keep_versions=1) == []

    numbers.patch(make_df(spark, SCHEMA_DDL, [("w", 25)]), ["n"])
    assert numbers.version().patches == []
    assert_rows(numbers.read(), [("a", 1), ("x", 2), ("c", 11), ("w", 25), ("d", None)])


def test_upsert_latest_considers_patched_rows(spark, numbers):
    numbers.patch(make_df(spark, SCHEMA_DDL, [("z", 2)]), ["n"])
    numbers.upsert_latest(
        make_df(spark, SCHEMA_DDL, [("m", 1), ("m", 2)]), ["n"], ["key"]
    )
    assert_rows(numbers.read(), [("m", 1), ("z", 2), ("c", 11), ("d", None)])
    assert len(numbers.read(["0"]).inputFiles()) == 1


def test_a_partition_can_be_emptied(spark, numbers):
    numbers.replace(make_df(spark, SCHEMA_DDL, []), ["0", "none"])
    assert_rows(numbers.read(), [("c", 11)])


def test_replace_rejects_rows_outside_target_partitions(spark, numbers):
    with pytest.raises(ValueError, match="not replaced"):
        numbers.replace(make_df(spark, SCHEMA_DDL, [("x", 12)]), ["0"])
    assert numbers.read().count() == 4


def test_commit_from_stale_version_fails_and_preserves_concurrent_write(
    spark, work, numbers
):
    stale_version = numbers.version()
    work.versioned_table("numbers").upsert(
        make_df(spark, SCHEMA_DDL, [("other writer", 11)]), ["n"]
    )
    with pytest.raises(FileExistsError):
        numbers.replace(numbers.read(["1"], stale_version), ["1"], base=stale_version)
    assert_rows(numbers.read(["1"]), [("other writer", 11)])
