import random
from collections import Counter
from itertools import accumulate

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallybrook.operators import groups, rows
from tallybrook.session import overridden
from tests.building import make_df
from tests.comparing import assert_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_cogroup_preserves_nulls_duplicates_and_unmatched_keys(spark):
    names = [("a", "y"), ("a", "x"), ("a", None), ("a", "x"), ("b", "z"), (None, "n")]
    means = [("a", 2.0), ("a", 1.0), ("c", 3.0), (None, None)]
    sides = {
        "names": (make_df(spark, "key STRING, value STRING", names), "value"),
        "means": (make_df(spark, "key STRING, value DOUBLE", means), "value"),
    }
    assert_rows(
        groups.cogroup("key", sides),
        [
            ("a", [None, "x", "x", "y"], [1.0, 2.0]),
            ("b", ["z"], []),
            ("c", [], [3.0]),
            (None, ["n"], [None]),
        ],
    )


@pytest.mark.parametrize("broadcast_groups", [1, 3, 100])
def test_group_sizes_are_independent_of_broadcast_limit(spark, broadcast_groups):
    keys = [None] * 40 + ["a", "b", "c"] * 5 + list("defg")
    df = make_df(spark, "id INT, key STRING", enumerate(keys))
    result_df = groups.with_group_size(df, "key", "size", broadcast_groups)
    assert_rows(
        result_df, [(index, key, Counter(keys)[key]) for index, key in enumerate(keys)]
    )


def test_group_sizes_are_aggregated_and_broadcast_once(spark):
    df = make_df(spark, "id INT, key STRING", enumerate(["hot"] * 8 + ["a", None]))
    result_df = groups.with_group_size(df, "key", "size", broadcast_groups=2)
    assert sorted(row["size"] for row in result_df.collect()) == [1] * 2 + [8] * 8
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )
    assert plan.count("functions=[count(1)]") == plan.count("+- BroadcastExchange") == 1


def test_group_sizes_of_empty_input(spark):
    counts_df = groups.count_per_key(spark.range(9).where("id > 9"), "id")
    for empty_df in (counts_df, counts_df.limit(0)):
        assert_rows(groups.with_group_size(empty_df, "n", "size"), [])


@pytest.mark.parametrize("limit", [0, 10**6])
def test_anti_join_broadcasts_keys_only_within_size_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(groups, "BROADCAST_KEY_BYTES", limit)
    df = make_df(
        spark, "key STRING, day INT", [("a", 1), ("a", 1), ("a", 2), ("a", None)]
    )
    unmatched_df = groups.anti_join_keys(
        df, make_df(spark, "key STRING, day INT", [("a", 1)])
    )
    assert_rows(unmatched_df, [("a", 2), ("a", None)])
    assert (
        "broadcast" in unmatched_df._jdf.queryExecution().analyzed().toString()
    ) == (limit > 0)


@pytest.mark.parametrize("limit", [0, 1000])
def test_semi_join_filters_unmatched_rows_before_shuffle(
    spark, work, monkeypatch, limit
):
    monkeypatch.setattr(groups, "BROADCAST_KEY_BYTES", limit)
    texts = [(f"text {n}", n) for n in [None, *range(500)]]
    make_df(spark, "body STRING, key BIGINT", texts).write.parquet(work.path("texts"))
    df = spark.read.parquet(work.path("texts"))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = groups.semi_join_keys(
            df, make_df(spark, "key INT", [(7,), (7,), (999,), (None,)])
        )
        assert_rows(matched_df, [("text 7", 7)])
        plan = matched_df._jdf.queryExecution().executedPlan().toString()
    nodes_above_scan = plan[: plan.index("FileScan")].splitlines()[::-1]
    first_join_or_exchange = next(
        node for node in nodes_above_scan if "Join" in node or "Exchange" in node
    )
    assert "BroadcastHashJoin" in first_join_or_exchange


def test_count_by_side_matches_cogroup_on_skewed_keys(spark):
    rng = random.Random(3)
    keys = ["hot", "hot", *"abcd"]
    sides = {
        side: [(rng.choice(keys), rng.choice([None, "x", "y"])) for _ in range(size)]
        for side, size in (("left", 3000), ("right", 9))
    }
    sides = {
        side: make_df(spark, "key STRING, value STRING", records)
        for side, records in sides.items()
    }
    cogrouped_df = groups.cogroup(
        "key", {side: (df, "value") for side, df in sides.items()}
    )
    assert_rows(
        groups.count_by_side(sides),
        [
            (key, value, left.count(value), right.count(value))
            for key, left, right in cogrouped_df.collect()
            for value in {*left, *right}
        ],
    )


def test_running_total_continues_across_partitions(spark):
    rng = random.Random(4)
    counts = [(f"w{index}", rng.choice([1, 1, 1, 2, 50])) for index in range(500)]
    sorted_counts = sorted(counts, key=lambda row: (-row[1], row[0]))
    totals = list(accumulate(n for _, n in sorted_counts))
    with overridden(spark, NO_COALESCE_CONF):
        df = make_df(spark, "word STRING, n BIGINT", counts)
        assert_rows(
            groups.with_running_total(df, [F.desc("n"), "word"], "n"),
            [
                (*row, index + 1, totals[index], totals[-1])
                for index, row in enumerate(sorted_counts)
            ],
        )


def test_latest_per_key_returns_latest_row_even_with_null_values(spark):
    versions = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        ("b", None, 1, "only"),
    ]
    df = make_df(spark, "key STRING, time INT, id INT, value STRING", versions * 2)
    assert_rows(groups.latest_per_key(df, ["key"], ["time", "id"]), versions[2:])


def test_global_mean_avoids_overflow_and_returns_no_rows_for_all_null_input(spark):
    df = make_df(spark, "number INT", [(2**31 - 1,)] * 3 + [(None,)])
    assert_rows(groups.mean_per_key(df, [], "number"), [(3, 2147483647.0)])
    assert_rows(groups.mean_per_key(df.where("number IS NULL"), [], "number"), [])


def test_row_operators_accept_python_udfs(spark):
    df = make_df(spark, "id INT, text STRING", [(1, "a b"), (2, ""), (3, None)])

    @F.pandas_udf("id BIGINT, shouted STRING")
    def uppercase_text(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": batch["id"], "shouted": batch["text"].str.upper()})

    @F.udf(returnType="ARRAY<STRUCT<part: STRING>>", useArrow=True)
    def split_text(row):
        return [{"part": part} for part in (row["text"] or "").split()]

    @F.pandas_udf("BOOLEAN")
    def is_odd(batch: pd.DataFrame) -> pd.Series:
        return batch["id"] % 2 == 1

    uppercased_df = rows.map_rows(df, uppercase_text, "id INT, text STRING")
    assert_rows(uppercased_df, [(1, "A B"), (2, ""), (3, None)])
    assert_rows(rows.flat_map_rows(df, split_text, "part STRING"), [("a",), ("b",)])
    assert_rows(rows.filter_rows(df, is_odd), [(1, "a b"), (3, None)])
    assert_rows(rows.filter_rows(df, lambda row: row["text"] != ""), [(1, "a b")])
