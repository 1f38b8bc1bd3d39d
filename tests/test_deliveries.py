import random

from tallybrook.operators import deliveries, windows
from tests.building import at, make_single_column_df, make_df, message, messages
from tests.comparing import assert_rows

SECONDS_PER_DAY = 86_400


def test_backlog_by_minute_matches_brute_force(spark):
    rng = random.Random(7)
    intervals = [
        (0, 60),
        (60, 60.000001),
        (100, 90),
        (SECONDS_PER_DAY - 60, SECONDS_PER_DAY),
        (SECONDS_PER_DAY - 1, 3 * SECONDS_PER_DAY + 1),
    ]
    for _ in range(200):
        published_at = rng.randrange(0, 4 * SECONDS_PER_DAY, 20)
        intervals.append(
            (published_at, published_at + rng.choice([-5, 20, 60, 500, 9000]))
        )
    rows = [
        message(1, end, start, key=f"k{n}") for n, (start, end) in enumerate(intervals)
    ]
    redeliveries = [message(1, 9 * SECONDS_PER_DAY, 0, key="k2"), rows[0]]

    expected = []
    for now in range(0, 5 * SECONDS_PER_DAY, 60):
        if pending := [start for start, end in intervals if start <= now < end]:
            expected.append((at(now), len(pending), at(min(pending))))
    assert_rows(
        deliveries.backlog_by_minute(messages(spark, rows + redeliveries)), expected
    )


def test_finds_time_gaps_within_and_across_days(spark):
    seconds = [
        0,
        59.9,
        60,
        240,
        SECONDS_PER_DAY - 1,
        SECONDS_PER_DAY,
        SECONDS_PER_DAY + 60,
        3 * SECONDS_PER_DAY + 61,
    ]
    assert_rows(
        windows.find_time_gaps(
            make_single_column_df(spark, "time TIMESTAMP", map(at, seconds)), "time"
        ),
        [
            (at(120), at(240), 2),
            (at(300), at(SECONDS_PER_DAY - 60), 1434),
            (at(SECONDS_PER_DAY + 120), at(3 * SECONDS_PER_DAY + 60), 2879),
        ],
    )


def test_row_at_allowed_lateness_boundary_is_dropped(spark):
    rows = [
        message(1, 59.999, 0),
        message(b"", 60, 59),
        message(1, 70, 0),
        message(1, 129, 60),
    ]
    assert_rows(
        deliveries.loss_by_allowed_lateness(messages(spark, rows), [0, 10, 60]),
        [(0, 3, 2, 0.75), (10, 1, 1, 0.25), (60, 0, 0, 0.0)],
    )


def test_every_lateness_threshold_is_reported_for_an_empty_topic(spark):
    expected = [(seconds, 0, 0, None) for seconds in (0, 10, 60, 600, 3600)]
    assert_rows(deliveries.loss_by_allowed_lateness(messages(spark, [])), expected)


def test_positive_and_negative_lag_is_floored(spark):
    messages_df = messages(spark, [message(1, 0.0019, 0), message(1, 0, 0.0001)])
    assert_rows(deliveries.with_lag(messages_df).select("lag_ms"), [(1,), (-1,)])


def test_audit_reports_zero_counts_and_null_publisher_group(spark):
    rows = [
        message(b"", 0, publisher=None),
        *[message(100, 0, key="twice")] * 2,
        message(99, 0),
    ]
    assert_rows(
        deliveries.audit_publishers(messages(spark, rows)),
        [(None, 1, 1, 1, 0, 0), (1, 3, 2, 0, 2, 2)],
    )


def test_reconcile_reports_each_discrepancy_type(spark):
    sent = [
        "fine",
        "lost",
        "lost",
        "again",
        "again",
        "logged twice",
        "logged twice",
        None,
    ]
    received = ["fine", "stray", "stray", "again", "again", "logged twice"]
    input_dfs = (
        make_df(spark, "message_id STRING", zip(ids)) for ids in (sent, received)
    )
    assert_rows(
        deliveries.reconcile(*input_dfs),
        [
            ("lost", 2, 0, "lost"),
            ("stray", 0, 2, "no_receipt"),
            ("again", 2, 2, "redelivered"),
            ("logged twice", 2, 1, "several_receipts"),
        ],
    )
