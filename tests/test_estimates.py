"""Compare approximate aggregations with exact results on the dataset and on stress-test inputs."""

import random
from collections import Counter

import pytest

from tallybrook.operators import estimates
from tallybrook.plans import deliveries, lines, number_streams, words
from tallybrook.plans.shared_sql import DELIVERIES, LINE_WORDS, MEASURED_LINES
from tests.building import make_single_column_df, make_df
from tests.comparing import assert_rows, collect_rows, run_sql


def encode_as_letters(number):
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


def assert_heavy_hitters(actual, counts):
    total = sum(counts.values())
    assert {word for word, n in counts.items() if n >= total / 1000} <= {
        row[0] for row in actual
    }
    for word, estimate, total_words in actual:
        assert total_words == total
        assert abs(estimate - counts[word]) <= total / 2000 <= counts[word]


def assert_percentiles(actual, groups, percentiles):
    assert sorted(row[:2] for row in actual) == sorted(
        (g, p) for g in groups for p in percentiles
    )
    for group, percentile, n, estimate in actual:
        values = groups[group]
        assert n == len(values) and estimate in values
        assert sum(value < estimate for value in values) <= (percentile + 0.5) / 100 * n
        assert (
            sum(value <= estimate for value in values) >= (percentile - 0.5) / 100 * n
        )


def test_heavy_hitters_on_dataset(spark, data_dir):
    counts = dict(run_sql(words.WORD_COUNTS_SQL, data_dir))
    assert_heavy_hitters(
        collect_rows(words.heavy_words_approx(spark, data_dir)), counts
    )


def test_heavy_hitters_when_vocabulary_exceeds_sketch_capacity(spark):
    tokens = (
        [encode_as_letters(n) for n in range(199_551)]
        + ["hot"] * 100_000
        + ["on"] * 300
        + ["low"] * 149
    )
    random.Random(5).shuffle(tokens)
    df = make_single_column_df(
        spark, "line_text STRING", [" ".join(tokens[n::100]) for n in range(100)]
    )
    assert_heavy_hitters(
        collect_rows(estimates.estimate_heavy_hitters(df.repartition(5))),
        Counter(tokens),
    )


def test_vocabulary_sizes_on_dataset(spark, data_dir):
    exact = f"""SELECT collection_name, [count(*), count(DISTINCT word)]
                FROM {LINE_WORDS} GROUP BY ROLLUP (collection_name)"""
    exact = dict(run_sql(exact, data_dir))
    actual = collect_rows(words.vocabulary_size_approx(spark, data_dir))
    assert len(actual) == len(exact)
    for collection, n_words, estimate in actual:
        assert n_words == exact[collection][0]
        assert estimate == pytest.approx(exact[collection][1], rel=0.05, abs=2)


def test_text_without_words_returns_no_estimates(spark):
    df = make_df(spark, "text_lines", [(1, "c", "f", "12 !"), (2, "c", "f", "")])
    assert_rows(estimates.estimate_heavy_hitters(df), [])
    assert_rows(estimates.estimate_vocabulary_sizes(df, "collection_name"), [])


def test_line_length_percentiles_on_dataset(spark, data_dir):
    lengths_sql = (
        f"SELECT collection_name, list(length) FROM {MEASURED_LINES} GROUP BY ALL"
    )
    actual = collect_rows(lines.line_length_quantiles(spark, data_dir))
    assert_percentiles(
        actual, dict(run_sql(lengths_sql, data_dir)), (25, 50, 75, 90, 99)
    )


def test_lag_percentiles_on_dataset(spark, data_dir):
    lags_sql = f"""SELECT date_trunc('hour', published_at),
                      list(floor((epoch_us(received_at) - epoch_us(published_at)) / 1000))
               FROM {DELIVERIES} GROUP BY ALL"""
    actual = collect_rows(deliveries.delivery_lag_quantiles(spark, data_dir))
    assert_percentiles(actual, dict(run_sql(lags_sql, data_dir)), (50, 90, 95, 99))


def test_percentiles_of_tiny_and_large_groups(spark):
    groups = {
        size: list(range(-3, size - 3)) for size in (1, 2, 10, 199, 1999, 2001, 30_000)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    df = make_df(spark, "size INT, value INT", rows).repartition(5)
    actual = collect_rows(
        estimates.estimate_percentiles(df, "size", "value", (25, 50, 90, 99))
    )
    assert_percentiles(actual, groups, (25, 50, 90, 99))


def test_distinct_messages_per_minute_on_dataset(spark, data_dir):
    exact = f"""SELECT date_trunc('minute', received_at),
                       [count(*), count(DISTINCT message_id), count(DISTINCT publisher_id)]
                FROM {DELIVERIES} GROUP BY ALL"""
    exact = dict(run_sql(exact, data_dir))
    actual = collect_rows(
        number_streams.stream_distinct_messages_approx(spark, data_dir)
    )
    assert sorted(row[0] for row in actual) == sorted(exact)
    for minute, n_deliveries, *distinct_counts in actual:
        assert n_deliveries == exact[minute][0]
        assert distinct_counts == pytest.approx(exact[minute][1:], rel=0.1, abs=4)
