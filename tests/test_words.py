import math
from itertools import product

from pyspark.sql import functions as F

from tallybrook.operators import lines, vocabulary, words
from tests.building import make_single_column_df, make_df
from tests.comparing import assert_rows
from tests.measuring import counted_rows


def test_threshold_is_exclusive(spark):
    lines_df = make_single_column_df(spark, "line_text STRING", ["a B"] * 100 + ["b"])
    assert_rows(words.filter_frequent(words.count_words(lines_df)), [("b", 101)])


def test_word_pairs_overlap_and_do_not_span_lines(spark):
    lines_df = make_single_column_df(
        spark, "line_text STRING", ["a, A 1 a b", "c", "", "!"]
    )
    assert_rows(words.count_word_pairs(lines_df), [("a", "a", 2), ("a", "b", 1)])


def test_flatten_pairs_accepts_arbitrary_key_and_field_names(spark):
    schema = "label STRING, items ARRAY<STRUCT<times: INT, text: STRING>>"
    grouped_df = make_df(
        spark, schema, [("x", [(2, "king"), (3, "the")]), ("y", []), (None, None)]
    )
    assert_rows(words.flatten_pairs(grouped_df, "items"), [("2:king",), ("3:the",)])


def test_large_group_is_split_into_chunks_with_total_group_size(spark):
    counts = [(f"w{index}", 1) for index in range(300)] + [("common", 9)]
    grouped_df = words.group_by_count(
        make_df(spark, "word STRING, n BIGINT", counts), pairs_per_list=20
    )
    assert grouped_df.agg(F.max(F.size("pairs"))).first()[0] <= 40
    assert_rows(
        words.flatten_pairs(grouped_df, keep=["group_size"]),
        [(f"{n}:{word}", 300 if n == 1 else 1) for word, n in counts],
    )


def test_line_summary_handles_empty_input(spark):
    empty_df = make_df(spark, "text_lines", [])
    assert_rows(lines.summarize_lines(empty_df), [(0, 0, 0, None, None, None)])


def test_file_without_letters_is_profiled(spark):
    lines_df = make_df(
        spark, "text_lines", [(1, "c", "digits", "12"), (2, "c", "digits", "")]
    )
    assert_rows(lines.profile_files(lines_df), [("digits", 2, 1, 0, 2, 1.0, 0, 0)])


def test_inverted_index_counts_each_line_once_regardless_of_length(spark):
    rows = [
        (5, "c", "f", "a A " * 50_000 + "z"),
        (3, "c", "f", "a"),
        (9, "c", "g", "A"),
    ]
    assert_rows(
        vocabulary.build_inverted_index(make_df(spark, "text_lines", rows)),
        [("a", "f", 100_001, 2, 3, 2), ("a", "g", 1, 1, 9, 2), ("z", "f", 1, 1, 5, 1)],
    )


def test_keywords_count_empty_files_and_break_ties_by_word(spark):
    files_df = make_df(
        spark, "file_path STRING, body STRING", [("f", "c b a"), ("g", "a"), ("h", "")]
    )
    assert_rows(
        vocabulary.extract_keywords(files_df, k=2),
        [
            ("f", 1, "b", 1, math.log(3)),
            ("f", 2, "c", 1, math.log(3)),
            ("g", 1, "a", 1, math.log(1.5)),
        ],
    )


def test_keywords_aggregate_rows_with_duplicate_or_null_paths(spark):
    documents = [("f", "a b"), (None, "b"), ("g", None), ("f", "A"), (None, "b c")]
    files_df = make_df(spark, "file_path STRING, body STRING", documents).repartition(5)
    assert_rows(
        vocabulary.extract_keywords(files_df),
        [
            ("f", 1, "a", 2, 2 * math.log(5)),
            ("f", 2, "b", 1, math.log(2.5)),
            (None, 1, "b", 2, 2 * math.log(2.5)),
            (None, 2, "c", 1, math.log(5)),
        ],
    )
    assert_rows(vocabulary.extract_keywords(files_df.limit(0)), [])


def test_keywords_shuffle_files_rather_than_their_common_words(spark):
    common_words = ["".join(letters) for letters in product("abcdefghij", repeat=2)]
    documents = [(f"file {n}", " ".join(common_words)) for n in range(300)]
    with counted_rows(spark) as row_counts:
        assert_rows(
            vocabulary.extract_keywords(
                make_df(spark, "file_path STRING, body STRING", documents), k=1
            ),
            [(path, 1, "aa", 1, 0.0) for path, _ in documents],
        )
    assert 0 < row_counts["shuffled"] < len(documents) * len(common_words) / 10


def test_vocabulary_comparison_has_null_ratios_when_one_side_is_empty(spark):
    comparison_df = vocabulary.compare_vocabularies(
        make_single_column_df(spark, "body STRING", [""]),
        make_single_column_df(spark, "line_text STRING", ["old old"]),
    )
    assert_rows(comparison_df, [("old", 0, 2, None)])
