"""Readers for a dataset directory with one ``<name>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from tallybrook.sources.topics import MESSAGE_SCHEMA, Topic

SCHEMAS = {
    "text_files": "file_path STRING, collection_name STRING, modified_at TIMESTAMP, body STRING",
    "file_updates": "update_id BIGINT, file_path STRING, changed_at TIMESTAMP, body STRING",
    "text_lines": "line_id BIGINT, collection_name STRING, file_path STRING, line_text STRING",
    "daily_cases": (
        "location_key STRING, report_date DATE, country_code STRING, subregion1_name STRING, "
        "aggregation_level INT, new_confirmed STRING, new_deceased STRING, new_tested STRING"
    ),
    "case_revisions": (
        "revision_id BIGINT, issued_at TIMESTAMP, location_key STRING, report_date DATE, "
        "withdrawn BOOLEAN, country_code STRING, subregion1_name STRING, new_confirmed STRING"
    ),
    "locations": (
        "location_key STRING, parent_key STRING, country_code STRING, place_name STRING, "
        "population BIGINT"
    ),
    "number_messages": MESSAGE_SCHEMA,
    "text_messages": MESSAGE_SCHEMA,
    "publish_receipts": (
        "receipt_id BIGINT, publisher_id BIGINT, sent_at TIMESTAMP, message_id STRING, "
        "error_text STRING"
    ),
    "outbound_numbers": "send_id BIGINT, publisher_id BIGINT, created_at TIMESTAMP, number INT",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def as_topic(spark: SparkSession, data_dir: str, name: str) -> Topic:
    """Expose a table as a topic backlog so that it can be streamed in place."""
    return Topic(spark, table_path(data_dir, name), SCHEMAS[name], stamps_receipt=False)
