"""Validate models against holdout data, a brute-force optimum and synthetic ground truth."""

import itertools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector, vector_to_array

from tallybrook.functions import text
from tallybrook.models import lda
from tallybrook.models.curves import cluster_profiles, weekly_profiles
from tallybrook.models.forecast import forecast_week
from tallybrook.models.themes import ThemeSettings, learn_themes
from tallybrook.plans import case_analysis, words
from tallybrook.plans.shared_sql import REPORTS
from tallybrook.session import materialize
from tallybrook.sources.dataset import read_table
from tests.building import make_df, january_date, report
from tests.comparing import assert_matches_sql, assert_rows, collect_rows, run_sql


def test_forecast_beats_mean_baseline_on_holdout_week(spark, data_dir):
    forecasts_df = case_analysis.regional_case_forecast(spark, data_dir)
    baseline_sql = f"""
        SELECT location_key, DATE '2024-01-24' + unnest(range(1, 8))::INT AS forecast_date, baseline
        FROM (SELECT location_key, avg(confirmed) AS baseline FROM {REPORTS}
              WHERE report_date BETWEEN DATE '2023-12-26' AND DATE '2024-01-24' GROUP BY ALL)"""
    assert_matches_sql(forecasts_df.drop("forecast"), baseline_sql, data_dir)
    assert all(0 <= row[-1] < math.inf for row in collect_rows(forecasts_df))

    predictions = {
        (location, day): pair for location, day, *pair in collect_rows(forecasts_df)
    }
    actuals = run_sql(
        f"SELECT location_key, report_date, confirmed FROM {REPORTS}", data_dir
    )
    errors = [
        np.subtract(predictions[row[:2]], row[2])
        for row in actuals
        if row[:2] in predictions
    ]
    baseline_mae, forecast_mae = np.abs(errors).mean(axis=0).tolist()
    assert forecast_mae <= 0.9 * baseline_mae
    metrics_df = case_analysis.regional_forecast_error(spark, data_dir)
    assert_rows(metrics_df, [(len(errors), forecast_mae, baseline_mae)])


def test_forecast_ignores_future_reports_and_tolerates_invalid_counts(spark):
    steady = [
        report("steady", day, "2147483647" if day == 20 else "50")
        for day in range(-30, 25)
    ]
    edge_cases = [
        report("garbage", 20, "n/a"),
        report("negative", 24, "-9"),
        report("gone", -40, "5"),
    ]
    excluded = [
        report("steady", 25, "9999"),
        report("steady", None, "9999"),
        report("new", 26, "1"),
    ]
    reports_df = make_df(spark, "daily_cases", steady + edge_cases + excluded)
    forecasts = collect_rows(forecast_week(reports_df, january_date(24)))
    expected = {"steady": 50, "garbage": 0, "negative": 0}
    assert len(forecasts) == 7 * len(expected)
    for location, _, _, forecast in forecasts:
        assert forecast == pytest.approx(expected[location], rel=0.3, abs=0.5)


def test_forecast_trains_on_full_history(spark):
    def run_forecast(rows):
        reports_df = make_df(spark, "daily_cases", [report("A", 24, "100"), *rows])
        return [
            row[-1]
            for row in sorted(collect_rows(forecast_week(reports_df, january_date(24))))
        ]

    # Forty weeks earlier, counts were halved on the same weekday as the first forecast day.
    history = [
        report("old", day, "50" if day % 7 == 25 % 7 else "100")
        for day in range(-290, -255)
    ]
    assert run_forecast(history) == pytest.approx([50] + [100] * 6, rel=0.1)


def test_forecast_without_history_equals_baseline(spark):
    forecasts_df = forecast_week(
        make_df(spark, "daily_cases", [report("A", 24, "6")]), january_date(24)
    )
    assert_rows(
        forecasts_df, [("A", january_date(day), 6.0, 6.0) for day in range(25, 32)]
    )


def test_profiles_zero_negative_weeks_and_drop_empty_locations(spark):
    rows = [
        report("A", 31, "3"),
        report("A", 24, "-5"),
        report("A", 11, "1"),
        report("A", 10, "9"),
    ]
    reports_df = make_df(spark, "daily_cases", [*rows, report("B", 31, "x")])
    profiles_df = weekly_profiles(reports_df, january_date(31), 3)
    assert_rows(profiles_df, [("A", [0.25, 0.0, 0.75])])


def squared_error(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(((members - members.mean(axis=0)) ** 2).sum() for members in clusters)


def validate_and_get_labels(clusters_df, profiles):
    """Validate the reported centroid distances and return the points and their cluster labels."""
    assignments = {
        key: (cluster, distance) for key, cluster, distance in collect_rows(clusters_df)
    }
    assert assignments.keys() == profiles.keys()
    points = np.array(list(profiles.values()))
    labels, distances = map(np.array, zip(*(assignments[key] for key in profiles)))
    centroids = np.array([points[labels == label].mean(axis=0) for label in labels])
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids, axis=1), abs=1e-9
    )
    return points, labels


def run_clustering(spark, profiles):
    df = make_df(spark, "location_key INT, profile ARRAY<DOUBLE>", enumerate(profiles))
    return validate_and_get_labels(
        cluster_profiles(df.coalesce(1)), dict(enumerate(profiles))
    )


def test_clustering_error_is_close_to_brute_force_optimum(spark):
    points, labels = run_clustering(
        spark, np.random.default_rng(8).dirichlet([1] * 3, 8).tolist()
    )
    assignments = (
        np.array((0, *rest)) for rest in itertools.product(range(4), repeat=7)
    )
    min_error = min(squared_error(points, assignment) for assignment in assignments)
    assert squared_error(points, labels) <= 1.25 * min_error


@pytest.mark.parametrize("n_others", [0, 3])
def test_cluster_count_matches_distinct_profile_count(spark, n_others):
    near_duplicates = [
        [0.5 + 1e-12 * step, 0.5 - 1e-12 * step] for step in range(1, n_others + 1)
    ]
    _, labels = run_clustering(spark, [[0.5, 0.5]] * 50 + near_duplicates)
    assert len(set(labels)) == n_others + 1 and set(labels) <= {0, 1, 2, 3}


def test_dataset_clustering_error_is_close_to_kmeans_with_restarts(spark, data_dir):
    weekly_totals = defaultdict(lambda: np.zeros(13))
    query = f"""SELECT location_key, (report_date - DATE '2023-11-02') // 7, sum(confirmed) AS total
                FROM {REPORTS} WHERE report_date BETWEEN DATE '2023-11-02' AND DATE '2024-01-31'
                GROUP BY ALL HAVING total > 0"""
    for location, week, total in run_sql(query, data_dir):
        weekly_totals[location][week] = total
    profiles = {
        location: totals / totals.sum() for location, totals in weekly_totals.items()
    }
    clusters_df = case_analysis.regional_curve_clusters(spark, data_dir)
    points, labels = validate_and_get_labels(clusters_df, profiles)
    assert set(labels) == {0, 1, 2, 3}

    for seed in range(30):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(30):
            ref_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[ref_labels == label].mean(axis=0) for label in set(ref_labels)]
            )
        assert squared_error(points, labels) <= 1.25 * squared_error(points, ref_labels)


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(9)
    true_topics = {
        topic: [topic + letter for letter in "abcdefgh"] for topic in ("sea", "farm")
    }
    files = [
        (f"{topic}/{i}", " ".join(["the", *rng.choices(vocab, k=40)]))
        for topic, vocab in true_topics.items()
        for i in range(15)
    ]
    files_df = make_df(
        spark, "file_path STRING, body STRING", [*files, ("empty/0", "")]
    )
    settings = ThemeSettings(themes=2, leading_words=8, max_file_share=0.6, passes=10)
    model = learn_themes(files_df, settings)
    top_words = {
        row.topic_id: sorted(row.leading_words) for row in model.words.collect()
    }
    assert sorted(top_words.values()) == sorted(true_topics.values())
    topic_weights = collect_rows(model.mixes)
    assert len(topic_weights) == 2 * 31
    for path, topic_id, weight in topic_weights:
        vocab = true_topics.get(path.split("/")[0])
        expected = 0.5 if vocab is None else float(vocab == top_words[topic_id])
        assert weight == pytest.approx(expected, abs=0.1)


def test_topic_weights_sum_to_one_for_every_file(spark, data_dir):
    topics_df = words.file_topics(spark, data_dir).filter(
        "weight >= 0 AND size(leading_words) = 10"
    )
    totals_df = topics_df.groupBy("file_path").sum("weight").toDF("file_path", "total")
    assert_matches_sql(
        totals_df, "SELECT file_path, 1::DOUBLE AS total FROM text_files", data_dir
    )


def test_topic_model_recovers_rare_topic_in_large_vocabulary(spark):
    rng = random.Random(2)
    common_words = [
        "".join(letters) for letters in itertools.product("abcdefghi", repeat=4)
    ]
    rare_words = [f"rare{word}" for word in common_words[:300]]
    files = [
        (f"common/{n}", " ".join(rng.sample(common_words, 1500))) for n in range(60)
    ]
    files += [(f"rare/{n}", " ".join(rng.sample(rare_words, 200))) for n in range(6)]
    files_df = make_df(spark, "file_path STRING, body STRING", files)
    model = learn_themes(files_df, ThemeSettings(themes=3, max_file_share=0.6))
    topics = model.words.collect()
    rare_topic_ids = [
        row.topic_id for row in topics if set(row.leading_words) <= set(rare_words)
    ]
    rare_topics_df = model.mixes.filter(model.mixes.topic_id.isin(rare_topic_ids))
    weights_df = rare_topics_df.groupBy("file_path").sum("weight")
    assert {path for path, weight in collect_rows(weights_df) if weight > 0.9} == {
        p for p, _ in files[60:]
    }


def test_topic_model_beats_unigram_baseline_on_holdout_words(spark):
    # The smaller datasets have too few words to fit 12 topics.
    files_df = read_table(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "text_files"
    )
    files = collect_rows(files_df.select("file_path", text.words("body")))
    train_files = [(path, " ".join(tokens[::2])) for path, tokens in files]
    model = learn_themes(make_df(spark, "file_path STRING, body STRING", train_files))
    topic_weights, word_weights = (
        defaultdict(lambda: np.zeros(ThemeSettings.themes)) for _ in range(2)
    )
    for path, topic_id, weight in collect_rows(model.mixes):
        topic_weights[path][topic_id] = weight
    for topic_id, word, weight in collect_rows(model.weights):
        word_weights[word][topic_id] = weight

    counts = Counter(
        word for _, tokens in files for word in tokens[::2] if word in word_weights
    )
    holdout = [
        (path, word)
        for path, tokens in files
        for word in tokens[1::2]
        if word in counts
    ]
    likelihood_ratios = [
        topic_weights[path] @ word_weights[word] * counts.total() / counts[word]
        for path, word in holdout
    ]
    assert np.exp(np.log(likelihood_ratios).mean()) > 1.01


@pytest.mark.parametrize("n_files", [1, 80])
def test_blockwise_lda_matches_spark_ml_topics_and_distributions(spark, n_files):
    rng = np.random.default_rng(4)
    dense_counts = [rng.poisson(rng.uniform(0.2, 3), 40) for _ in range(n_files)]
    files = [
        (n, row, np.flatnonzero(row), row[row > 0])
        for n, row in enumerate(dense_counts)
    ]
    df = make_df(
        spark, "n INT, dense ARRAY<INT>, features ARRAY<INT>, counts ARRAY<INT>", files
    )
    term_counts_df = materialize(df.repartition(9, "n").sortWithinPartitions("n"))
    model = lda.fit(term_counts_df, n_features=40, themes=3, passes=5, seed=7)

    vectors_df = term_counts_df.withColumn("vector", array_to_vector("dense"))
    ref_lda = LDA(featuresCol="vector", k=3, maxIter=5, seed=7, subsamplingRate=1.0)
    ref_lda.setLearningOffset(1.0).setLearningDecay(0.1)
    ref_model = (
        ref_lda.setDocConcentration([1.0])
        .setOptimizeDocConcentration(False)
        .fit(vectors_df)
    )
    np.testing.assert_allclose(model, ref_model.topicsMatrix().toArray(), rtol=1e-9)
    distributions_df = ref_model.transform(vectors_df).select(
        lda.mix(spark, model, "features", "counts"),
        vector_to_array("topicDistribution"),
    )
    np.testing.assert_allclose(*zip(*collect_rows(distributions_df)), rtol=1e-9)


def test_lda_iteration_uses_far_fewer_tasks_than_partitions(spark, monkeypatch):
    monkeypatch.setattr("tallybrook.models.themes.shuffle_width", lambda _: 40)
    files = [(str(n), "sea ship" if n % 2 else "farm cow") for n in range(200)]
    files_df = make_df(spark, "file_path STRING, body STRING", files)
    sc = spark.sparkContext

    def get_latest_task_id():
        return (
            sc.range(1, numSlices=1)
            .map(lambda _: TaskContext.get().taskAttemptId())
            .sum()
        )

    def count_training_tasks(passes):
        start_task_id = get_latest_task_id()
        learn_themes(
            files_df, ThemeSettings(themes=2, max_file_share=0.6, passes=passes)
        )
        return get_latest_task_id() - start_task_id

    assert count_training_tasks(passes=2) - count_training_tasks(passes=1) < 20


def test_files_without_words_produce_no_topics(spark):
    model = learn_themes(
        make_df(spark, "file_path STRING, body STRING", [("digits", "12")])
    )
    assert model.words.isEmpty() and model.mixes.isEmpty()
