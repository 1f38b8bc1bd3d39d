"""Rankings, indexes and comparisons built on word counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybrook.operators.groups import (
    count_by_side,
    top_per_key,
    with_group_size,
    with_running_total,
)
from tallybrook.operators.words import (
    count_words,
    explode_words,
    explode_words_with_last_flag,
)

# A task that counts words in whole files holds both partial and final aggregates in memory, so
# each task is sized to well under half of an input split.
TASKS_PER_SPLIT = 3


def top_words(lines: DataFrame, by: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent words per group, with their relative frequency in it."""
    counts = count_words(lines, by=[by])
    totals = counts.groupBy(F.col(by).alias("group")).agg(F.sum("n").alias("total"))
    top_k = top_per_key(counts, by, [F.desc("n"), "word"], k, "word_rank")
    return top_k.join(totals, F.col(by).eqNullSafe(F.col("group"))).select(
        by, "word_rank", "word", "n", (F.col("n") / F.col("total")).alias("word_share")
    )


def rank_with_coverage(counts: DataFrame) -> DataFrame:
    """Rank all words by count and add ``coverage``, the cumulative share of all occurrences."""
    return with_running_total(counts, [F.desc("n"), "word"], "n").select(
        "word",
        "n",
        F.col("position").alias("word_rank"),
        (F.col("running_total") / F.col("grand_total")).alias("coverage"),
    )


def build_inverted_index(lines: DataFrame) -> DataFrame:
    """Compute term frequency, line count, first line and document frequency per word and file."""
    postings = (
        explode_words_with_last_flag(lines, "line_text", keep=["file_path", "line_id"])
        .groupBy("word", "file_path")
        .agg(
            F.count("*").alias("n"),
            F.count_if("is_last").alias("n_lines"),
            F.min("line_id").alias("first_line_id"),
        )
    )
    return with_group_size(postings, "word", "n_files")


def extract_keywords(files: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` words by TF-IDF ``score`` in each file's ``body``.

    Files are repartitioned by path, so one task counts all of a file's words and discards most
    of them. This avoids shuffling individual words.
    """
    n_partitions = TASKS_PER_SPLIT * max(1, files.rdd.getNumPartitions())
    documents = files.select("file_path", "body").repartition(n_partitions, "file_path")
    counts = with_group_size(
        count_words(documents, "body", by=["file_path"]), "word", "n_files"
    )
    scored = counts.withColumn(
        "score", F.col("n") * F.log(files.count() / F.col("n_files"))
    )
    # Round so that scores differing only by floating-point error are treated as ties.
    order = [F.round("score", 9).desc(), "word"]
    top_k = top_per_key(scored, "file_path", order, k, "word_rank")
    return top_k.select("file_path", "word_rank", "word", "n", "score")


def compare_vocabularies(inbox_files: DataFrame, archive_lines: DataFrame) -> DataFrame:
    """Count words in the inbox and archive, with a relative frequency ratio for words in both."""
    counts = count_by_side(
        {
            "n_inbox": explode_words(inbox_files, "body"),
            "n_archive": explode_words(archive_lines),
        }
    )
    n_inbox = F.col("n_inbox")
    n_archive = F.col("n_archive")
    size_ratio = counts.agg(F.try_divide(F.sum(n_archive), F.sum(n_inbox))).scalar()
    is_in_both = (n_inbox > 0) & (n_archive > 0)
    return counts.withColumn(
        "share_ratio", F.when(is_in_both, n_inbox / n_archive * size_ratio)
    )
