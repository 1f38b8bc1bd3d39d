"""Word count and bigram count operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybrook.functions.arrays import zip_with_next
from tallybrook.functions.formats import format_count_word
from tallybrook.functions.text import fold_case, extract_words, words
from tallybrook.operators.groups import count_per_key, with_group_size

# A word is frequent if its count exceeds this threshold.
FREQUENCY_THRESHOLD = 100
PAIRS_PER_LIST = 10_000


def explode_words(
    df: DataFrame, text_col: str = "line_text", keep: Sequence[str] = ()
) -> DataFrame:
    """Explode text into one case-folded ``word`` row per token, retaining the ``keep`` columns."""
    tokens_df = df.select(*keep, F.explode(extract_words(text_col)).alias("token"))
    return tokens_df.select(*keep, fold_case("token").alias("word"))


def count_words(
    df: DataFrame, text_col: str = "line_text", by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences ``n`` of each ``word``, optionally grouped by the ``by`` columns.

    Partial aggregation means even the most frequent word shuffles only one row per task.
    """
    return count_per_key(explode_words(df, text_col, by), *by, "word")


def filter_frequent(
    counts_df: DataFrame, threshold: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Return rows whose count ``n`` is strictly greater than ``threshold``."""
    return counts_df.filter(F.col("n") > threshold)


def explode_words_with_last_flag(
    df: DataFrame, text_col: str, keep: Sequence[str]
) -> DataFrame:
    """Like :func:`explode_words`, but set ``is_last`` once per distinct word in each input row.

    Counting the flags gives a word's document frequency without shuffling document IDs, as a
    distinct count would.
    """
    sorted_df = df.select(*keep, F.sort_array(words(text_col)).alias("words"))
    exploded_df = sorted_df.select(
        *keep, F.inline(zip_with_next("words")).alias("word", "next_word")
    )
    is_last = ~F.col("word").eqNullSafe(F.col("next_word"))
    return exploded_df.select(*keep, "word", is_last.alias("is_last"))


def count_word_pairs(df: DataFrame, text_col: str = "line_text") -> DataFrame:
    """Count ``(first_word, second_word)`` bigrams. Bigrams do not span input rows."""
    tokenized_df = df.select(words(text_col).alias("words"))
    bigrams_df = tokenized_df.select(
        F.inline(zip_with_next("words")).alias("first_word", "second_word")
    )
    return count_per_key(
        bigrams_df.filter("second_word IS NOT NULL"), "first_word", "second_word"
    )


def group_by_count(
    counts_df: DataFrame, pairs_per_list: int = PAIRS_PER_LIST
) -> DataFrame:
    """Group word counts by ``n`` into rows of ``(n, group_size, pairs)``.

    The key is skewed, as about half of any vocabulary occurs once, so large groups are salted
    into rows of roughly ``pairs_per_list`` pairs. ``group_size`` is always the full group's size.
    """
    sized_df = with_group_size(counts_df.select("word", "n"), "n", "group_size")
    salt = F.pmod(F.xxhash64("word"), F.ceil(F.col("group_size") / pairs_per_list))
    return (
        sized_df.groupBy("n", "group_size", salt.alias("piece"))
        .agg(F.collect_list(F.struct("n", "word")).alias("pairs"))
        .drop("piece")
    )


def flatten_pairs(
    df: DataFrame, pairs_col: str = "pairs", keep: Sequence[str] = ()
) -> DataFrame:
    """Explode an array of ``(count, word)`` into ``count:word`` lines, regardless of group key."""
    exploded_df = df.select(*keep, F.inline(pairs_col).alias("pair_count", "pair_word"))
    line = format_count_word(F.col("pair_count"), F.col("pair_word"))
    return exploded_df.select(line.alias("line"), *keep)
