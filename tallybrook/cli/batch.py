"""CLI commands for batch jobs."""

import logging
from datetime import date, datetime
from pathlib import Path
from typing import Literal

from pyspark.sql import SparkSession

from tallybrook.cli.tables import (
    resolve_quarantine_table,
    deliveries,
    destination,
    source,
    resolve_table_name,
)
from tallybrook.jobs import loads, regional_reports, word_reports
from tallybrook.jobs.archive import MessageArchive
from tallybrook.jobs.case_history import CaseHistory
from tallybrook.jobs.case_store import CaseStore
from tallybrook.jobs.compaction import TARGET_BYTES, compact_table
from tallybrook.jobs.minute_means import backfill_minute_means
from tallybrook.jobs.publishing import publish_numbers
from tallybrook.jobs.quarantine import RecoverableMeans
from tallybrook.jobs.word_store import WordCountStore
from tallybrook.models.curves import cluster_profiles, weekly_profiles
from tallybrook.models.forecast import forecast_week, held_out_errors
from tallybrook.models.themes import ThemeSettings, learn_themes
from tallybrook.operators.words import FREQUENCY_THRESHOLD
from tallybrook.plans.catalog import discover_queries
from tallybrook.sources.kafka import open_topic
from tallybrook.sources.tables import Table
from tallybrook.sources.text_files import read_numbered_lines
from tallybrook.sources.versioned import VersionedTable
from tallybrook.sources.warehouse import DEFAULT_COUNTRY, DEFAULT_DAYS

log = logging.getLogger(__name__)


def frequent_words(
    spark: SparkSession, *, files: str, output: str, above: int = FREQUENCY_THRESHOLD
) -> None:
    """Write a 'word: count' line for each frequent word in a text file, glob or directory."""
    word_reports.write_frequent_words(spark, files, output, above)


def scan_text(spark: SparkSession, *, files: str, output: str) -> None:
    """Load text files into a Parquet table of numbered lines."""
    read_numbered_lines(spark, files).write.parquet(output)


def word_index(spark: SparkSession, *, lines: str, output: str) -> None:
    """Write a word-to-file inverted index from a table of lines."""
    word_reports.write_word_index(source(spark, lines), output)


def merge_word_counts(
    spark: SparkSession, *, store: str, files: str, updates: str
) -> None:
    """Merge a table of file updates into the word counts in STORE/counts."""
    WordCountStore(store, source(spark, files)).merge(source(spark, updates))


def themes(
    spark: SparkSession, *, files: str, output: str, count: int = ThemeSettings.themes
) -> None:
    """Fit a topic model to a table of files; write theme words and per-file theme distributions."""
    result = learn_themes(source(spark, files), ThemeSettings(themes=count))
    result.words.write.parquet(f"{output}/words")
    result.mixes.write.parquet(f"{output}/mixes")


def regional_report(
    spark: SparkSession,
    *,
    table: str,
    output: str,
    country: str = DEFAULT_COUNTRY,
    days: int = DEFAULT_DAYS,
    run_date: date | None = None,
) -> None:
    """Write one country's mean daily cases per location as text; the run date defaults to today."""
    table_name = resolve_table_name(spark, table)
    regional_reports.write_regional_report(
        spark, table_name, output, country, days, run_date
    )


def country_reports(
    spark: SparkSession,
    *,
    table: str,
    output: str,
    days: int = DEFAULT_DAYS,
    run_date: date | None = None,
) -> None:
    """Write mean daily cases per location as Parquet, with one directory per country."""
    regional_reports.write_country_reports(source(spark, table), output, days, run_date)


def merge_revisions(
    spark: SparkSession, *, store: str, reports: str, revisions: str
) -> None:
    """Merge revisions into stored case reports; a new store is initialized from the reports."""
    case_store = CaseStore(spark, store)
    case_store.fill_if_new(source(spark, reports))
    case_store.merge(source(spark, revisions))


def merge_history(
    spark: SparkSession, *, store: str, reports: str, revisions: str
) -> None:
    """Merge revisions into a history table that retains every version of each case report."""
    history = CaseHistory(spark, store)
    history.fill_if_new(source(spark, reports))
    history.merge(source(spark, revisions))


def reports_as_of(
    spark: SparkSession, *, store: str, time: datetime, output: str
) -> None:
    """Write a point-in-time snapshot of the case report history."""
    CaseHistory(spark, store).in_force(time).write.parquet(output)


def forecast(spark: SparkSession, *, table: str, output: str, as_of: date) -> None:
    """Forecast the week after a date and log the holdout error for days with actuals."""
    reports = source(spark, table)
    forecast_week(reports, as_of).write.parquet(output)
    errors = held_out_errors(spark.read.parquet(output), reports).first()
    log.info("held-out errors: %s", errors.asDict())


def cluster_curves(
    spark: SparkSession, *, table: str, output: str, last_day: date, count: int = 4
) -> None:
    """Cluster locations by the shape of their case curves over the last 13 weeks."""
    cluster_profiles(
        weekly_profiles(source(spark, table), last_day), count
    ).write.parquet(output)


def load_records(
    spark: SparkSession,
    *,
    records: str,
    schema_file: Path,
    table: str,
    quarantine: str | None = None,
    load_id: str | None = None,
) -> None:
    """Append records to a table with a schema declared in JSON, creating the table if needed."""
    quarantine_table = resolve_quarantine_table(spark, table, "quarantine", quarantine)
    df = source(spark, records)
    schema_json = schema_file.read_text()
    loads.load_records(
        df, schema_json, destination(spark, table), quarantine_table, load_id
    )


def compact(
    spark: SparkSession, *, name: str, target_bytes: int = TARGET_BYTES
) -> None:
    """Compact small files in a partitioned catalog table and list the superseded directories."""
    for path in compact_table(Table(spark, name), target_bytes):
        print(path)


def publish(
    spark: SparkSession,
    *,
    numbers: str,
    topic: str,
    encoding: Literal["proto", "text"] = "proto",
    refused: str | None = None,
    load_id: str | None = None,
) -> None:
    """Publish a table of numbers to a topic."""
    quarantine_table = resolve_quarantine_table(spark, topic, "refused", refused)
    df = source(spark, numbers)
    publish_numbers(
        df, open_topic(spark, topic), quarantine_table, encoding, load_id=load_id
    )


def backfill_means(
    spark: SparkSession,
    *,
    messages: str,
    store: str,
    time: Literal["received_at", "published_at"] = "received_at",
) -> None:
    """Backfill per-minute means from stored messages, overwriting the minutes they cover."""
    backfill_minute_means(
        deliveries(spark, messages), VersionedTable(spark, store), time
    )


def store_means(
    spark: SparkSession, *, messages: str, store: str, load_id: str
) -> None:
    """Merge a batch of deliveries into the means in STORE/means and quarantine invalid ones."""
    RecoverableMeans(spark, store).add(deliveries(spark, messages), load_id)


def replay_quarantine(spark: SparkSession, *, store: str) -> None:
    """Replay quarantined deliveries with text-encoded numbers to correct the stored means."""
    RecoverableMeans(spark, store).replay()


def archive(spark: SparkSession, *, messages: str, store: str, load_id: str) -> None:
    """Upsert a batch of deliveries into an archive with one row per message."""
    MessageArchive(spark, store).merge(deliveries(spark, messages), load_id)


def replay_hour(
    spark: SparkSession,
    *,
    store: str,
    hour: datetime,
    topic: str,
    load_id: str | None = None,
) -> None:
    """Republish one hour of archived messages to a topic."""
    n_replayed = MessageArchive(spark, store).replay_hour(
        hour, open_topic(spark, topic), load_id
    )
    log.info("messages replayed: %s", n_replayed)


def superseded(spark: SparkSession, *, store: str, keep_versions: int = 10) -> None:
    """List the directories referenced only by older versions of a store."""
    for path in VersionedTable(spark, store).superseded_folders(keep_versions):
        print(path)


def query(
    spark: SparkSession, *, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on a dataset directory; write Parquet or show the first rows."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"there is no query {name}; choose from: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=80)


COMMANDS = (
    frequent_words,
    scan_text,
    word_index,
    merge_word_counts,
    themes,
    regional_report,
    country_reports,
    merge_revisions,
    merge_history,
    reports_as_of,
    forecast,
    cluster_curves,
    load_records,
    compact,
    publish,
    backfill_means,
    store_means,
    replay_quarantine,
    archive,
    replay_hour,
    superseded,
    query,
)
