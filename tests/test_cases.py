from datetime import date

import pytest

from tallybrook.jobs import regional_reports
from tallybrook.operators import case_audits, cases
from tallybrook.sources.text_files import read_lines
from tallybrook.sources.warehouse import read_recent_reports
from tests.building import make_df, january_date, report
from tests.comparing import assert_rows

RUN_DATE = january_date(31)
REPORTS = [
    report("A", 1, "999"),
    report("A", 2, "10"),
    report("A", 3, None),
    report("A", 4, "5", name="Nord"),
    report("B", 5, "-4", name=None),
    report("B", 6, "x", name=""),
    report("C", 7, "2147483648", name="East"),
    report("C", 61, "3", name="East"),
    report("D", 8, "7", country="PL"),
    report("E", None, "1"),
]


def create_reports_view(spark, rows):
    make_df(spark, "daily_cases", rows).createOrReplaceTempView("reports_under_test")
    return "reports_under_test"


def test_regional_report_lines(spark, work):
    output = work.path("report")
    regional_reports.write_regional_report(
        spark, create_reports_view(spark, REPORTS), output, run_date=RUN_DATE
    )
    lines = ["A:(North);5.0", "A:(Nord);5.0", "B:();-2.0", "C:(East);1.5"]
    assert_rows(read_lines(spark, output), [(line,) for line in lines])


def test_regional_report_defaults_to_the_last_30_days(spark, work):
    today = (date.today() - january_date(0)).days
    table = create_reports_view(
        spark, [report("A", today - 28, "4"), report("A", today - 30, "8")]
    )
    result_df = regional_reports.write_regional_report(
        spark, table, work.path("report")
    )
    assert_rows(result_df, [("A", "North", 4.0, "A:(North);4.0")])


def test_null_location_key_fails_the_job(spark, work):
    table = create_reports_view(spark, [report(None, 9, "1")])
    with pytest.raises(Exception, match="location_key is null"):
        regional_reports.write_regional_report(
            spark, table, work.path("out"), run_date=RUN_DATE
        )


def test_query_parameters_prevent_sql_injection(spark):
    # The injection payload is synthetic test data.
    result_df = read_recent_reports(
        spark, create_reports_view(spark, REPORTS), "UA' OR '1' = '1", run_date=RUN_DATE
    )
    assert_rows(result_df, [])


def test_reports_can_be_read_by_country_with_edge_case_codes(spark, work):
    codes = ["UA", "ua", "", "01", "a/b ", None]
    reports_df = make_df(
        spark, "daily_cases", [report("A", 9, "2", country=code) for code in codes]
    )
    output = work.path("reports")
    regional_reports.write_country_reports(reports_df, output, run_date=RUN_DATE)
    for code in codes[:-1]:
        country_df = regional_reports.read_country_reports(spark, output, code)
        assert_rows(country_df, [(code, "A", "North", 1, 2.0)])
    assert regional_reports.read_country_reports(spark, output).count() == 5


def test_trailing_means_span_calendar_days_not_rows(spark):
    rows = [
        report("A", 1, "9"),
        report("A", 30, "1"),
        report("A", 30, "2"),
        report("A", 31, None),
    ]
    assert_rows(
        cases.trailing_means(make_df(spark, "daily_cases", rows), 30),
        [
            ("A", january_date(1), 1, 9.0),
            ("A", january_date(30), 3, 4.0),
            ("A", january_date(31), 3, 1.0),
        ],
    )


def test_mean_change_requires_positive_previous_mean(spark):
    rows = [
        report("A", 1, "0"),
        report("A", 2, "4"),
        report("B", 1, "2"),
        report("B", 31, "3"),
    ]
    assert_rows(
        cases.mean_change(
            make_df(spark, "daily_cases", [*rows, report("C", 32, "1")]), RUN_DATE, 30
        ),
        [("A", 4.0, 0.0, None), ("B", 3.0, 2.0, 1.5)],
    )


def test_trend_requires_two_distinct_dates(spark):
    rows = [
        report("A", 29, "1"),
        report("A", 30, "3"),
        report("B", 9, "1"),
        report("B", 9, "5"),
    ]
    trends_df = cases.fit_trends(make_df(spark, "daily_cases", rows), RUN_DATE, 30)
    assert_rows(trends_df, [("A", 2, 2.0, 5.0)])


def test_gap_extends_to_run_date_when_location_stops_reporting(spark):
    rows = [report("A", day, "1") for day in (20, 20, 22, 23, 40, None)] + [
        report("B", 31, "1")
    ]
    assert_rows(
        case_audits.find_reporting_gaps(make_df(spark, "daily_cases", rows), RUN_DATE),
        [
            ("A", january_date(21), january_date(21), 1),
            ("A", january_date(24), january_date(31), 8),
        ],
    )
