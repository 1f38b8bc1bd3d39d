"""Word count and vocabulary queries on ``text_lines`` and ``text_files``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.functions import text
from tallybrook.jobs.word_reports import (
    read_word_report,
    with_count_line,
    write_word_index,
)
from tallybrook.jobs.word_store import WordCountStore
from tallybrook.models.themes import learn_themes
from tallybrook.operators import estimates, groups, rows, vocabulary, words
from tallybrook.plans.shared_sql import FILE_WORDS, LINE_WORDS, words_sql
from tallybrook.plans.workspace import Workspace
from tallybrook.sources.dataset import as_topic, read_table
from tallybrook.sources.text_files import write_lines
from tallybrook.streaming.words import daily_word_job


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def _read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files")


TOKENS_SQL = r"""
    SELECT line_id, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS token
    FROM (SELECT line_id, regexp_split_to_array(line_text, '[^\p{L}]+') AS tokens FROM text_lines)
"""


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into numbered tokens, keeping leading and trailing empty tokens."""
    tokens = F.posexplode(text.split_tokens("line_text")).alias("index", "token")
    tokens_df = _read_lines(spark, data_dir).select("line_id", tokens)
    return tokens_df.select("line_id", (F.col("index") + 1).alias("token_no"), "token")


LETTER_RUNS_SQL = f"SELECT line_id, token FROM {LINE_WORDS}"


def drop_empty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's non-empty tokens in their original case."""
    token = F.explode(text.extract_words("line_text")).alias("token")
    return _read_lines(spark, data_dir).select("line_id", token)


SPELLING_COUNTS_SQL = f"SELECT token, count(*) AS n FROM {LINE_WORDS} GROUP BY ALL"


def count_per_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token before case folding."""
    return groups.count_per_key(drop_empty_tokens(spark, data_dir), "token")


FOLDED_SPELLINGS_SQL = f"SELECT DISTINCT token, word FROM {LINE_WORDS}"


def lower_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct token with its lowercase form."""
    distinct_tokens = drop_empty_tokens(spark, data_dir).select("token").distinct()
    return distinct_tokens.withColumn("word", text.fold_case("token"))


NUMBERED_WORDS_SQL = f"SELECT line_id, word_no, word FROM {LINE_WORDS}"


def flat_map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-map each line to one row per word, with the word's position."""

    def to_numbered_words(line: Column) -> Column:
        return F.transform(
            text.extract_words(line["line_text"]),
            lambda token, index: F.struct(
                line["line_id"], index + 1, text.fold_case(token)
            ),
        )

    schema = "line_id BIGINT, word_no INT, word STRING"
    return rows.flat_map_rows(_read_lines(spark, data_dir), to_numbered_words, schema)


WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM {LINE_WORDS} GROUP BY ALL"


def count_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return words.count_words(_read_lines(spark, data_dir))


FREQUENT_WORDS_SQL = f"{WORD_COUNTS_SQL} HAVING n > 100"


def filter_count_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that occur more than 100 times."""
    return words.filter_frequent(count_words(spark, data_dir))


WORD_COUNT_LINES_SQL = f"SELECT *, word || ': ' || n AS line FROM ({WORD_COUNTS_SQL})"


def format_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word with its count and formatted report line."""
    return with_count_line(count_words(spark, data_dir))


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full word report as text shards and read it back."""
    output = Workspace(spark, "text_sink").path("report")
    write_lines(format_word_count(spark, data_dir), output)
    return read_word_report(spark, output)


GROUPED_COUNT_LINES_SQL = f"""
    SELECT n || ':' || word AS line, count(*) OVER (PARTITION BY n) AS group_size
    FROM ({WORD_COUNTS_SQL})
"""


def flatten_grouped_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group words by count and flatten them to ``count:word`` lines with their group size."""
    grouped_df = words.group_by_count(count_words(spark, data_dir))
    return words.flatten_pairs(grouped_df, keep=["group_size"])


FREQUENT_PAIRS_SQL = f"""
    SELECT first_word, second_word, count(*) AS n
    FROM (SELECT word AS first_word,
                 lead(word) OVER (PARTITION BY line_id ORDER BY word_no) AS second_word
          FROM {LINE_WORDS})
    WHERE second_word IS NOT NULL GROUP BY ALL HAVING n > 100
"""


def frequent_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams that occur more than 100 times."""
    return words.filter_frequent(words.count_word_pairs(_read_lines(spark, data_dir)))


TOP_WORDS_SQL = f"""
    SELECT collection_name,
           row_number() OVER (PARTITION BY collection_name ORDER BY n DESC, word)::INT AS word_rank,
           word, n, n / sum(n) OVER (PARTITION BY collection_name) AS word_share
    FROM (SELECT collection_name, word, count(*) AS n FROM {LINE_WORDS} GROUP BY ALL)
    QUALIFY word_rank <= 20
"""


def top_words_per_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words in each collection."""
    return vocabulary.top_words(_read_lines(spark, data_dir), "collection_name")


RANK_COVERAGE_SQL = f"""
    SELECT word, n, row_number() OVER ranked AS word_rank,
           sum(n) OVER ranked / sum(n) OVER () AS coverage
    FROM ({WORD_COUNTS_SQL}) WINDOW ranked AS (ORDER BY n DESC, word)
"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency, with the cumulative share of the text covered at each rank."""
    return vocabulary.rank_with_coverage(count_words(spark, data_dir))


WORD_INDEX_SQL = f"""
    SELECT word, file_path, count(*) AS n, count(DISTINCT line_id) AS n_lines,
           min(line_id) AS first_line_id, count(*) OVER (PARTITION BY word) AS n_files
    FROM {LINE_WORDS} GROUP BY word, file_path
"""


def word_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an inverted index with each word's counts and first line per file."""
    output = Workspace(spark, "word_file_index").path("index")
    write_word_index(_read_lines(spark, data_dir), output)
    return spark.read.parquet(output)


KEYWORDS_SQL = f"""
    SELECT file_path,
           row_number() OVER (PARTITION BY file_path ORDER BY round(score, 9) DESC, word)::INT
               AS word_rank,
           word, n, score
    FROM (SELECT file_path, word, count(*) AS n,
                 n * ln((SELECT count(*) FROM text_files) / count(*) OVER (PARTITION BY word))
                     AS score
          FROM {FILE_WORDS} GROUP BY file_path, word)
    QUALIFY word_rank <= 5
"""


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's top five words by TF-IDF score."""
    return vocabulary.extract_keywords(_read_files(spark, data_dir))


VOCABULARY_COMPARISON_SQL = f"""
    SELECT word, coalesce(inbox.n, 0) AS n_inbox, coalesce(archive.n, 0) AS n_archive,
           (inbox.n / sum(inbox.n) OVER ()) / (archive.n / sum(archive.n) OVER ()) AS share_ratio
    FROM (SELECT word, count(*) AS n FROM {FILE_WORDS} GROUP BY ALL) inbox
    FULL JOIN ({WORD_COUNTS_SQL}) archive USING (word)
"""


def vocabulary_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word frequencies in incoming files and archived lines, keeping unmatched words."""
    return vocabulary.compare_vocabularies(
        _read_files(spark, data_dir), _read_lines(spark, data_dir)
    )


UPDATED_WORD_COUNTS_SQL = f"""
    WITH current_files AS (
        SELECT file_path, body FROM text_files ANTI JOIN file_updates USING (file_path)
        UNION ALL
        SELECT file_path, body FROM file_updates
        QUALIFY row_number() OVER (PARTITION BY file_path
                                   ORDER BY changed_at DESC, update_id DESC) = 1)
    SELECT word, count(*) AS n FROM {words_sql("current_files", "body")} GROUP BY ALL
"""


def word_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``file_updates`` into the stored word counts of ``text_files`` and return them."""
    path = Workspace(spark, "word_counts_merge").path("store")
    store = WordCountStore(path, _read_files(spark, data_dir))
    store.fill_if_new()
    store.merge(read_table(spark, data_dir, "file_updates"))
    return store.read()


DAILY_WORD_COUNTS_SQL = f"""
    SELECT make_timestamp(epoch_us(modified_at))::DATE AS file_date, word, count(*) AS n,
           count(DISTINCT file_path) AS n_files
    FROM {FILE_WORDS} GROUP BY ALL
"""


def stream_daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files as a stream and count words per modification date."""
    ws = Workspace(spark, "stream_daily_word_counts")
    files = as_topic(spark, data_dir, "text_files").stream()
    table = ws.versioned_table("counts")
    daily_word_job(files, table, ws.checkpoint).drain()
    return table.read()


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count per collection and overall."""
    return estimates.estimate_vocabulary_sizes(
        _read_lines(spark, data_dir), "collection_name"
    )


def heavy_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for the heavy hitters: words that make up at least 0.1% of the text."""
    return estimates.estimate_heavy_hitters(_read_lines(spark, data_dir))


def file_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model and return each file's topic weights with each topic's top words."""
    topic_model = learn_themes(_read_files(spark, data_dir))
    words_per_topic = F.broadcast(topic_model.words)
    return topic_model.mixes.join(words_per_topic, "topic_id").select(
        "file_path", "topic_id", "weight", "leading_words"
    )
