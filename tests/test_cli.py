import inspect

import pytest

from tallybrook.cli import batch, main, streams
from tallybrook.sources.text_files import read_lines
from tests.building import at, make_df, report, make_revision
from tests.comparing import assert_rows


def run(command, **options):
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize(
    "command", [*batch.COMMANDS, *streams.COMMANDS], ids=lambda c: c.__name__
)
def test_command_exits_when_required_options_are_missing(command, capsys):
    with pytest.raises(SystemExit):
        run(command.__name__.replace("_", "-"))
    assert "the following arguments are required" in capsys.readouterr().err


def test_frequent_words(spark, tmp_path):
    (tmp_path / "play.txt").write_text("The king, the KING! Exit.")
    run("frequent-words", files=tmp_path / "*.txt", output=tmp_path / "out", above=1)
    assert_rows(read_lines(spark, str(tmp_path / "out")), [("the: 2",), ("king: 2",)])


def test_regional_report_reads_parquet_directory(spark, work):
    table = work.path("reports")
    output = work.path("out")
    make_df(spark, "daily_cases", [report("A", 9, "3", country="PL")]).write.parquet(
        table
    )
    run(
        "regional-report",
        table=table,
        output=output,
        country="PL",
        run_date="2024-01-31",
    )
    assert_rows(read_lines(spark, output), [("A:(North);3.0",)])


def test_regional_report_reads_the_merged_store(spark, work):
    reports, revisions, store, output = map(
        work.path, ["reports", "revisions", "store", "out"]
    )
    revision_rows = [
        make_revision(1, 0, "A", 9, "5"),
        make_revision(2, 0, "B", 9, "1", withdrawn=True),
    ]
    make_df(
        spark, "daily_cases", [report("A", 9, "3"), report("B", 9, "4")]
    ).write.parquet(reports)
    make_df(spark, "case_revisions", revision_rows).write.parquet(revisions)
    run("merge-revisions", store=store, reports=reports, revisions=revisions)
    run("regional-report", table=store, output=output, run_date="2024-01-31")
    assert_rows(read_lines(spark, output), [("A:(North);5.0",)])


def test_publish_then_average(spark, work):
    numbers = work.path("numbers")
    topic = work.path("topic")
    table = work.path("means")
    make_df(
        spark, "outbound_numbers", [(1, 1, at(0), 10), (2, 1, at(0), 21)]
    ).write.parquet(numbers)
    run("publish", numbers=numbers, topic=topic)
    options = {"checkpoint": work.checkpoint, "mode": "drain", "batch_limit": 1}
    run("minute-means", topic=topic, table=table, **options)
    run("store-means", messages=topic, store=work.path("store"), load_id="all")
    run("replay-quarantine", store=work.path("store"))
    assert_rows(work.versioned_table("store/means").read().select("mean"), [(15.5,)])
    assert_rows(spark.read.parquet(table).drop("load"), [(15.5,)])


def test_runs_predefined_query_by_name(spark, work, data_dir):
    run("query", name="line_metrics", data_dir=data_dir, output=work.path("out"))
    assert spark.read.parquet(work.path("out")).first().n_lines > 0
    with pytest.raises(SystemExit, match="choose from: .*count_words"):
        run("query", name="unknown", data_dir=data_dir)


@pytest.mark.parametrize(
    "command", streams.COMMANDS, ids=lambda command: command.__name__
)
def test_every_streaming_command_builds_its_job(spark, work, command, tmp_path):
    parameters = inspect.signature(command).parameters.values()
    required = [
        p.name for p in parameters if p.kind is p.KEYWORD_ONLY and p.default is p.empty
    ]
    options = {name: work.topic(name).path for name in required}
    if "subscription" in options:
        options["subscription"] = "mine"
    if "schema_file" in options:
        options["schema_file"] = tmp_path / "schema.json"
        options["schema_file"].write_text(
            '{"fields": [{"name": "n", "type": "INT64"}]}'
        )
    if "reports" in options:
        make_df(spark, "daily_cases", []).write.parquet(
            options["reports"], mode="append"
        )
    assert all(stage.rows.isStreaming for stage in command(spark, **options).stages)
