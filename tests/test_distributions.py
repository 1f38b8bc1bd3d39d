import random
import statistics
from fractions import Fraction

import pytest

from tallybrook.operators.distributions import clipped_means, describe_spread
from tests.building import make_df
from tests.comparing import assert_rows

INT_MAX = 2**31 - 1
GROUPS = {
    "single": [5],
    "equal": [INT_MAX] * 7,
    "extremes": [-INT_MAX - 1, INT_MAX],
    "huge and close": [INT_MAX] * 999 + [INT_MAX - 1],
    "exactly three deviations": [0] * 9 + [10],
    "the same, far from zero": [INT_MAX] * 9 + [INT_MAX - 7],
    "just beyond": [0] * 10 + [-10],
    "many passes": [
        *range(40),
        *(sign * 9**power for power in range(3, 9) for sign in (1, -1)),
    ],
    "scattered": [
        random.Random(seed).randint(-INT_MAX, INT_MAX) for seed in range(500)
    ],
}


@pytest.fixture
def numbers(spark):
    rows = [(name, value) for name, values in GROUPS.items() for value in values]
    return make_df(spark, "name STRING, number INT", rows)


def reference_sigma_clip(values):
    inliers, n_iterations = [Fraction(value) for value in values], 0
    while True:
        mean, variance = statistics.mean(inliers), statistics.pvariance(inliers)
        next_inliers = [
            value for value in inliers if (value - mean) ** 2 <= 9 * variance
        ]
        if next_inliers == inliers:
            return len(values), len(inliers), float(mean), n_iterations
        inliers, n_iterations = next_inliers, n_iterations + 1


def test_spread_statistics_are_exact(numbers):
    def compute_expected_stats(values):
        median = float(statistics.median(values))
        return len(values), min(values), max(values), median, statistics.pstdev(values)

    expected = [
        (name, *compute_expected_stats(values)) for name, values in GROUPS.items()
    ]
    assert_rows(describe_spread(numbers, "name"), expected)


@pytest.mark.parametrize("values_per_task", [1, 1000])
def test_single_task_and_distributed_sigma_clipping_match_reference(
    numbers, values_per_task
):
    expected = [
        (name, *reference_sigma_clip(values)) for name, values in GROUPS.items()
    ]
    assert max(n_iterations for *_, n_iterations in expected) >= 5
    assert_rows(
        clipped_means(numbers, "name", values_per_task=values_per_task), expected
    )
