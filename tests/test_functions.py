import random
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tallybrook.functions import formats, integers, text, times
from tallybrook.session import overridden
from tests.building import make_single_column_df
from tests.comparing import assert_rows


def evaluate(spark, schema, values, expression):
    return [
        result
        for (result,) in make_single_column_df(spark, schema, values)
        .select(expression)
        .collect()
    ]


def test_tokenization_utf16_length_and_blank_detection(spark):
    expected = [
        ("The king, the KING!", ["the", "king", "the", "king"], 19, False),
        ("", [], 0, True),
        ("   ", [], 3, True),
        ("\t\f\x00", [], 3, True),
        ("don't re-enter 42x_y", ["don", "t", "re", "enter", "x", "y"], 20, False),
        ("Éçà ÑU", ["éçà", "ñu"], 6, False),
        ("\xa0", [], 1, False),
        ("\u3000\u2028", [], 2, False),
        ("a\U0001f600", ["a"], 3, False),
        ("\U00010400", ["\U00010428"], 2, False),
        ("e\u0301x", ["e", "x"], 3, False),
        ("İX ΟΔΟΣ'Α Σ", ["i\u0307x", "οδος", "α", "σ"], 11, False),
    ]
    lines_df = make_single_column_df(
        spark, "line STRING", [line for line, *_ in expected]
    )
    expressions = text.words("line"), text.utf16_length("line"), text.is_blank("line")
    assert_rows(lines_df.select("line", *expressions), expected)


def test_split_keeps_leading_and_trailing_empty_tokens(spark):
    actual = evaluate(
        spark, "line STRING", [" a, b!", "", "1"], text.split_tokens("line")
    )
    assert actual == [["", "a", "b", ""], [""], ["", ""]]


def test_case_folding_ignores_jvm_default_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        actual = evaluate(spark, "word STRING", ["IÉ", "İ"], text.fold_case("word"))
    finally:
        locale.setDefault(original_locale)
    assert actual == ["ié", "i\u0307"]


def test_ill_formed_utf8_is_replaced_as_unicode_recommends(spark):
    # The corrupted bytes are synthetic test data.
    boundary_bytes = bytes.fromhex(
        "00 34 7f 80 8f 90 9f a0 bf c0 c2 df e0 e2 ed ef f0 f1 f4 f5 ff"
    )
    rng = random.Random(1)
    payloads = [b"", b"\xff\xfe4", b"4\xe2\x82", b"\xef\xbb\xbf7", b"\xed\xa0\x80"]
    payloads += [
        bytes(rng.choices(boundary_bytes, k=rng.randint(1, 6))) for _ in range(5000)
    ]
    actual = evaluate(
        spark, "payload BINARY", payloads, text.decode_utf8(F.col("payload"))
    )
    assert actual == [payload.decode(errors="replace") for payload in payloads]


def test_integer_parsing_accepts_only_plain_int32_strings(spark):
    valid = {"7": 7, "+7": 7, "007": 7, "-7": -7, "-0": 0, "0" * 40 + "1": 1}
    valid |= {"2147483647": 2**31 - 1, "-2147483648": -(2**31)}
    invalid = [
        None,
        "",
        "x",
        " 7",
        "7\n",
        "1.5",
        "1e2",
        "2147483648",
        "-2147483649",
        "+",
        "--1",
        "٣",
    ]
    values = [*valid, *invalid]
    parsed = evaluate(spark, "text STRING", values, integers.parse_int(F.col("text")))
    assert parsed == [*valid.values(), *[None] * len(invalid)]
    defaulted = evaluate(
        spark, "text STRING", values, integers.int_or_default(F.col("text"))
    )
    assert defaulted == [*valid.values(), *[0] * len(invalid)]


def test_means_use_shortest_round_trip_format(spark):
    row_expr = formats.format_delimited_row(
        formats.key_label(F.lit("A"), F.lit('a;"b')), F.col("mean")
    )
    lines = evaluate(
        spark, "mean DOUBLE", [5.0, 0.0, 0.001, 1e-4, 1.25e7, -2.0], row_expr
    )
    expected_means = ["5.0", "0.0", "0.001", "1.0E-4", "1.25E7", "-2.0"]
    assert lines == [f'A:(a;"b);{mean}' for mean in expected_means]

    rng = random.Random(2)
    totals = [rng.getrandbits(rng.randint(1, 32)) for _ in range(9999)]
    means = [total / rng.randint(1, 999) for total in totals]
    lines = evaluate(spark, "mean DOUBLE", means, row_expr)
    assert [Decimal(line.split(";")[-1]) for line in lines] == [
        Decimal(repr(m)) for m in means
    ]


def test_truncation_uses_utc_in_any_session_time_zone_and_before_epoch(spark):
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 0, 30, 0, 1, tzinfo=UTC),
    ]
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        truncated_df = make_single_column_df(
            spark, "time TIMESTAMP", timestamps
        ).select(times.truncate("time", times.HOUR), times.utc_date("time"))
        assert_rows(
            truncated_df,
            [
                (datetime(2024, 1, 31, 23), date(2024, 1, 31)),
                (datetime(1969, 12, 31), date(1969, 12, 31)),
            ],
        )


def test_cutoff_is_relative_to_run_date_or_today():
    assert times.cutoff_date(date(2024, 1, 31), 30) == date(2024, 1, 1)
    today = date.today()
    assert (today - times.cutoff_date(None, 30)).days in (29, 30)
