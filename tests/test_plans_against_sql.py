"""Compare each built-in query that has a SQL equivalent against DuckDB on the same tables."""

import pytest

from tallybrook.plans import (
    case_analysis,
    case_tables,
    deliveries,
    lines,
    number_streams,
    numbers,
    regional,
    topics,
    words,
)
from tests.comparing import assert_matches_sql

STATEMENTS = {
    regional.regional_mean: regional.REGIONAL_REPORT_SQL,
    number_streams.stream_minute_mean: number_streams.STORED_MEANS_SQL,
    words.text_sink: words.WORD_COUNT_LINES_SQL,
    lines.line_length: lines.LINE_LENGTHS_SQL,
    lines.is_blank: lines.BLANK_FLAGS_SQL,
    lines.line_metrics: lines.LINE_METRICS_SQL,
    lines.blank_line_count: lines.BLANK_LINES_SQL,
    lines.line_length_distribution: lines.LENGTH_DISTRIBUTION_SQL,
    lines.file_line_profile: lines.FILE_PROFILES_SQL,
    lines.filter_rows: lines.WORDLESS_LINES_SQL,
    words.split_words: words.TOKENS_SQL,
    words.drop_empty_tokens: words.LETTER_RUNS_SQL,
    words.count_per_element: words.SPELLING_COUNTS_SQL,
    words.lower_case: words.FOLDED_SPELLINGS_SQL,
    words.flat_map_rows: words.NUMBERED_WORDS_SQL,
    words.count_words: words.WORD_COUNTS_SQL,
    words.filter_count_above: words.FREQUENT_WORDS_SQL,
    words.format_word_count: words.WORD_COUNT_LINES_SQL,
    words.flatten_grouped_counts: words.GROUPED_COUNT_LINES_SQL,
    words.frequent_word_pairs: words.FREQUENT_PAIRS_SQL,
    words.top_words_per_collection: words.TOP_WORDS_SQL,
    words.word_rank_coverage: words.RANK_COVERAGE_SQL,
    words.word_file_index: words.WORD_INDEX_SQL,
    words.file_keywords: words.KEYWORDS_SQL,
    words.vocabulary_comparison: words.VOCABULARY_COMPARISON_SQL,
    words.word_counts_merge: words.UPDATED_WORD_COUNTS_SQL,
    words.stream_daily_word_counts: words.DAILY_WORD_COUNTS_SQL,
    regional.filter_equals: regional.ONE_COUNTRY_SQL,
    regional.filter_trailing_days: regional.RECENT_REPORTS_SQL,
    regional.cutoff_date: regional.CUTOFF_EFFECT_SQL,
    regional.sql_source: regional.SELECTED_REPORTS_SQL,
    regional.project_record: regional.REPORT_RECORDS_SQL,
    regional.int_or_default: regional.CLEANED_COUNTS_SQL,
    regional.null_to_empty: regional.CLEANED_NAMES_SQL,
    regional.key_measure: regional.LOCATION_COUNTS_SQL,
    regional.key_label: regional.LOCATION_LABELS_SQL,
    regional.distinct_pairs: regional.LOCATION_NAMES_SQL,
    regional.format_key_label: regional.KEY_LABELS_SQL,
    regional.mean_per_key: regional.LOCATION_MEANS_SQL,
    regional.inner_join: regional.NAMED_MEANS_SQL,
    regional.format_delimited_row: regional.REGIONAL_REPORT_SQL,
    regional.regional_mean_all_countries: regional.COUNTRY_REPORTS_SQL,
    regional.map_rows: regional.LABELLED_RECORDS_SQL,
    case_analysis.regional_mean_history: case_analysis.TRAILING_MEANS_SQL,
    case_analysis.regional_mean_change: case_analysis.MEAN_CHANGE_SQL,
    case_analysis.top_regions_by_incidence: case_analysis.TOP_INCIDENCE_SQL,
    case_analysis.weekly_country_cases: case_analysis.WEEKLY_TOTALS_SQL,
    case_analysis.regional_trend_fit: case_analysis.TRENDS_SQL,
    case_analysis.location_rollup: case_analysis.SUBTREE_TOTALS_SQL,
    case_analysis.regional_count_audit: case_analysis.COUNT_AUDIT_SQL,
    case_analysis.region_name_conflicts: case_analysis.NAME_CONFLICTS_SQL,
    case_analysis.reporting_gaps: case_analysis.REPORTING_GAPS_SQL,
    case_tables.table_create_if_needed: case_tables.COMPLETE_RECORDS_SQL,
    case_tables.cogroup_by_key: case_tables.REPORTED_AND_REVISED_SQL,
    case_tables.cogroup_counts: case_tables.VALUE_COUNTS_BY_SIDE_SQL,
    case_tables.case_report_versions: case_tables.REPORT_VERSIONS_SQL,
    case_tables.case_revisions_merge: case_tables.REVISED_REPORTS_SQL,
    case_tables.stream_regional_mean: case_tables.REVISED_MEANS_SQL,
    topics.topic_stream_source: topics.STREAMED_DELIVERIES_SQL,
    topics.invalid_payload_quarantine: topics.INVALID_DELIVERIES_SQL,
    topics.quarantine_replay: topics.RECOVERED_MEANS_SQL,
    topics.text_message_ingest: topics.MESSAGE_TEXTS_SQL,
    topics.text_to_proto_relay: topics.RELAYED_PAYLOADS_SQL,
    topics.publish_to_minute_mean: topics.OUTBOUND_MEANS_SQL,
    numbers.proto_decode: numbers.DECODED_MESSAGES_SQL,
    numbers.extract_field: numbers.VALID_NUMBERS_SQL,
    numbers.mean_global: numbers.OVERALL_MEAN_SQL,
    numbers.tumbling_window: numbers.DELIVERY_WINDOWS_SQL,
    numbers.project_mean_row: numbers.MEANS_ONLY_SQL,
    numbers.minute_mean_backfill: numbers.MEANS_WITH_BOUNDS_SQL,
    numbers.mean_rollup: numbers.ROLLED_UP_MEANS_SQL,
    numbers.silent_minutes: numbers.TIME_GAPS_SQL,
    numbers.minute_number_spread: numbers.MINUTE_SPREAD_SQL,
    numbers.minute_clipped_mean: numbers.CLIPPED_MEANS_SQL,
    number_streams.watermark_emit: number_streams.CLOSED_MINUTES_SQL,
    number_streams.discard_fired_windows: number_streams.OPEN_MINUTES_SQL,
    number_streams.table_append: number_streams.SHARED_TABLE_SQL,
    number_streams.stream_sliding_mean: number_streams.SLIDING_MEANS_SQL,
    number_streams.stream_deduplicated_mean: number_streams.DEDUPLICATED_MEANS_SQL,
    number_streams.stream_publisher_mean: number_streams.PUBLISHER_MEANS_SQL,
    number_streams.stream_publisher_sessions: number_streams.SESSIONS_SQL,
    number_streams.stream_mean_alerts: number_streams.ALERTS_SQL,
    number_streams.stream_topic_comparison: number_streams.TOPIC_COMPARISON_SQL,
    deliveries.lateness_loss: deliveries.LATENESS_LOSS_SQL,
    deliveries.subscription_backlog: deliveries.BACKLOG_SQL,
    deliveries.publisher_payload_audit: deliveries.PUBLISHER_AUDIT_SQL,
    deliveries.delivery_reconciliation: deliveries.RECONCILIATION_SQL,
    deliveries.publish_failures: deliveries.PUBLISH_FAILURES_SQL,
    deliveries.stream_overdue_messages: deliveries.OVERDUE_SQL,
    deliveries.message_archive: deliveries.ARCHIVE_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), STATEMENTS[query], data_dir)
