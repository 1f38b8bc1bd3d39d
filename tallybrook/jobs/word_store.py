"""Incrementally maintained word counts for a changing collection of files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybrook.operators.groups import semi_join_keys
from tallybrook.operators.words import count_words, explode_words
from tallybrook.session import cached
from tallybrook.sources.versioned import VersionedTable, hash_buckets

_COUNT_SCHEMA = "word STRING, n BIGINT, is_gone BOOLEAN"
_UPDATE_SCHEMA = "update_id BIGINT, file_path STRING, changed_at TIMESTAMP, body STRING"


class WordCountStore:
    """Word counts for ``original_files`` with all subsequent updates applied.

    ``original_files`` is an immutable table of ``(file_path, body)``. The store also keeps the
    latest update for each file, so that it can subtract the old counts when the file changes
    again.
    """

    def __init__(self, path: str, original_files: DataFrame):
        spark = original_files.sparkSession
        self._original_files = original_files.select("file_path", "body")
        self._counts = VersionedTable(spark, f"{path}/counts").create_if_missing(
            _COUNT_SCHEMA, hash_buckets(spark, "word"), ["word"], hidden_if="is_gone"
        )
        self._updates = VersionedTable(spark, f"{path}/updates").create_if_missing(
            _UPDATE_SCHEMA, hash_buckets(spark, "file_path")
        )

    def read(self) -> DataFrame:
        """Return the current word counts as ``(word, n)``."""
        return self._counts.read()

    def fill_if_new(self) -> None:
        """Load the word counts of the original files if the table has never been written to."""
        if self._counts.version().number == 0:
            counts = _with_tombstone_flag(count_words(self._original_files, "body"))
            self._counts.replace(counts, marks={"updates": 0})

    def merge(self, updates: DataFrame) -> None:
        """Apply ``(update_id, file_path, changed_at, body)`` rows; a null body deletes the file.

        Only the latest update per file applies, so merges are idempotent and order-independent.
        The counts table records which version of the updates table it reflects, so an interrupted
        merge is completed by the next one. The text of unchanged files is never shuffled, and only
        changed counts are written.
        """
        self.fill_if_new()
        updates = updates.select("update_id", "file_path", "changed_at", "body")
        self._updates.patch_latest(updates, ["file_path"], ["changed_at", "update_id"])
        applied_version = self._updates.version(self._counts.version().marks["updates"])
        latest_version = self._updates.version()
        if latest_version.number == applied_version.number:
            return
        before = self._updates.read(version=applied_version)
        after = self._updates.read(version=latest_version)
        changed_files = (
            after.select("file_path", "update_id")
            .join(
                before.select("file_path", F.col("update_id").alias("was")),
                "file_path",
                "left",
            )
            .filter("NOT update_id <=> was")
        )
        with cached(changed_files), cached(
            self._word_changes(changed_files, before, after)
        ) as deltas:
            existing_counts = semi_join_keys(self.read(), deltas.select("word"))
            counts = _with_tombstone_flag(
                _sum_word_counts(existing_counts.unionByName(deltas))
            )
            self._counts.patch(
                counts, ["word"], marks={"updates": latest_version.number}
            )

    def _word_changes(
        self, changed_files: DataFrame, before: DataFrame, after: DataFrame
    ) -> DataFrame:
        """Return the non-zero word count deltas (new minus old) for the changed files."""
        changed_paths = changed_files.select("file_path")
        first_updates = changed_files.filter("was IS NULL")
        old_texts = semi_join_keys(
            before.select("file_path", "body"), changed_paths
        ).unionByName(
            semi_join_keys(self._original_files, first_updates.select("file_path"))
        )
        new_texts = semi_join_keys(after, changed_paths).select(
            "body", F.lit(1).alias("n")
        )
        weighted_texts = new_texts.union(old_texts.select("body", F.lit(-1)))
        return _sum_word_counts(
            explode_words(weighted_texts, "body", keep=["n"])
        ).filter("n != 0")


def _sum_word_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _with_tombstone_flag(counts: DataFrame) -> DataFrame:
    return counts.withColumn("is_gone", F.col("n") == 0)
