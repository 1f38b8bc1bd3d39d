"""Per-minute means that can be corrected by replaying quarantined messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.functions.times import MINUTE, truncate
from tallybrook.operators.messages import TEXT, invalid_messages, valid_numbers
from tallybrook.session import cached
from tallybrook.sources.topics import MESSAGE_SCHEMA
from tallybrook.sources.versioned import Version, VersionedTable, utc_days

_MEAN_SCHEMA = (
    "window_start TIMESTAMP, n BIGINT, n_recovered BIGINT, mean DOUBLE, total DOUBLE"
)
# Commit marker on the means table that records the last replayed quarantine version.
_REPLAYED = "replayed"


class RecoverableMeans:
    """Maintain the ``means`` and ``quarantine`` tables for a binary-encoded topic.

    Some producers mistakenly publish decimal text to the topic. These messages are quarantined
    with all other invalid ones, and :meth:`replay` recovers them into their original minute.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._means = VersionedTable(spark, f"{path}/means").create_if_missing(
            _MEAN_SCHEMA, utc_days("window_start"), ["window_start"]
        )
        self._quarantine = VersionedTable(
            spark, f"{path}/quarantine"
        ).create_if_missing(MESSAGE_SCHEMA, utc_days("received_at"))

    def means(self) -> DataFrame:
        """Return ``(window_start, n, n_recovered, mean)``; ``n`` includes recovered messages."""
        return self._means.read().drop("total")

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()

    def add(self, messages: DataFrame, load_id: str) -> None:
        """Aggregate valid messages and quarantine the rest. Idempotent per ``load_id``."""
        self._release_recovered()
        load_marker = f"load {load_id}"
        if load_marker not in (base_version := self._means.version()).marks:
            self._count(
                valid_numbers(messages),
                False,
                {load_marker: base_version.number + 1},
                base_version,
            )
        if load_marker not in (base_version := self._quarantine.version()).marks:
            partitions = self._quarantine.partitions_of(messages)
            existing = self._quarantine.read(partitions, base_version)
            combined = existing.unionByName(invalid_messages(messages), True).select(
                existing.columns
            )
            self._quarantine.replace(
                combined,
                partitions,
                {load_marker: base_version.number + 1},
                base_version,
            )

    def replay(self) -> None:
        """Move quarantined messages that parse as text-encoded numbers into the means.

        The replayed quarantine version is committed atomically with the means. If a replay fails
        between the two table commits, the next one completes it without double counting.
        """
        base_version = self._means.version()
        quarantine_version = self._quarantine.version()
        if base_version.marks.get(_REPLAYED) != quarantine_version.number:
            recovered = valid_numbers(
                self._quarantine.read(version=quarantine_version), TEXT
            )
            self._count(
                recovered, True, {_REPLAYED: quarantine_version.number}, base_version
            )
        self._release_recovered()

    def _release_recovered(self) -> None:
        base_version = self._quarantine.version()
        if self._means.version().marks.get(_REPLAYED) != base_version.number:
            return
        if partitions := self._quarantine.partitions_of(
            valid_numbers(self.quarantined(), TEXT)
        ):
            remaining = invalid_messages(
                self._quarantine.read(partitions, base_version), TEXT
            )
            self._quarantine.replace(remaining, partitions, base=base_version)

    def _count(
        self, numbers: DataFrame, is_recovered: bool, marks: dict, base_version: Version
    ) -> None:
        increments = numbers.select(
            truncate("received_at", MINUTE).alias("window_start"),
            F.lit(1).alias("n"),
            F.lit(int(is_recovered)).alias("n_recovered"),
            F.col("number").cast("double").alias("total"),
        )
        with cached(_merge_partial_means(increments)) as increments:
            partitions = self._means.partitions_of(increments)
            merged = _merge_partial_means(
                self._means.read(partitions, base_version).unionByName(increments)
            )
            self._means.replace(merged, partitions, marks, base_version)


def _merge_partial_means(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start").agg(
        F.sum("n").alias("n"),
        F.sum("n_recovered").alias("n_recovered"),
        (F.sum("total") / F.sum("n")).alias("mean"),
        F.sum("total").alias("total"),
    )
