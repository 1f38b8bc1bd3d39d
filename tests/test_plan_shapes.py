"""Check physical plans for the optimizations that let queries scale to large inputs."""

import re

import pytest

from tallybrook.plans import deliveries, numbers, regional, words


def get_executed_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


@pytest.mark.parametrize(
    "query",
    [
        words.count_words,
        words.frequent_word_pairs,
        numbers.project_mean_row,
        deliveries.delivery_reconciliation,
    ],
    ids=lambda query: query.__name__,
)
def test_single_shuffle_with_partial_aggregation_and_no_python_udfs(
    spark, data_dir, query
):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("Exchange") == 1
    assert "partial_" in plan.split("Exchange")[1]
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "query", [words.count_words, words.frequent_word_pairs, words.flat_map_rows]
)
def test_each_line_is_split_once(spark, data_dir, query):
    assert get_executed_plan(query(spark, data_dir)).count("split(") == 1


def test_each_payload_is_decoded_once(spark, data_dir):
    assert (
        get_executed_plan(numbers.project_mean_row(spark, data_dir)).count("ascii(")
        == 1
    )


def test_country_and_date_filters_are_pushed_down(spark, data_dir, capsys):
    regional.format_delimited_row(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("PushedFilters") == 1
    assert (
        "EqualTo(country_code,UA)" in plan
        and "GreaterThan(report_date,2024-01-01)" in plan
    )
    assert "new_tested" not in plan


def test_map_rows_prunes_unused_columns(spark, data_dir):
    assert "new_tested" not in get_executed_plan(regional.map_rows(spark, data_dir))


def test_top_words_scans_once_and_applies_group_limit_before_shuffle(spark, data_dir):
    plan = get_executed_plan(words.top_words_per_collection(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)
