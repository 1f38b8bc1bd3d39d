"""Read and write UTF-8 text files as DataFrames of lines.

LF, CR and CRLF are all line terminators, a leading byte-order mark is stripped, and malformed
bytes are replaced with U+FFFD. Compressed files are recognised by their extension.

Spark cannot read paths whose names start with ``_`` or ``.``. Such input is rejected rather than
silently skipped, except for checksum files and job markers.

Large files use Spark's line reader, which splits them across tasks. Initialising that reader
costs several times more than reading a small file, so small files are read whole.
"""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybrook.functions.text import decode_utf8
from tallybrook.sources.storage import (
    ANY_FILE_AGE,
    HIDDEN_PREFIXES,
    StoragePath,
    parallel_map,
)

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 1024 * 1024
_COMPRESSED = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)$"
# Checksums, markers and metadata that Hadoop and Spark write alongside their output.
_JOB_ARTIFACT_PATTERN = re.compile(
    r"/(\.[^/]*\.crc|_SUCCESS|_temporary|_spark_metadata)(/|$)"
)
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
# If a folder level has at most this many entries, they are globbed individually, in parallel.
_MAX_BRANCHES = 256
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(
    spark: SparkSession, path: str, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Read a file, glob or folder (recursively) into one ``line_text`` row per line."""
    small_df, large_df = _read_by_file_size(spark, path, small_bytes)
    lines_df = small_df.select("line_text")
    return (
        lines_df if large_df is None else lines_df.union(large_df.select("line_text"))
    )


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    relative_to: str | None = None,
    small_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Read lines as ``(file_path, line_no, line_text)``, numbered from 1 within each file."""
    small_df, large_df = _read_by_file_size(spark, path, small_bytes, relative_to)
    return small_df if large_df is None else small_df.union(_number_lines(large_df))


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive in a folder.

    Files must be moved in once fully written; a ``_`` or ``.`` prefix marks a file as incomplete.
    Logs a warning if such a file exists at startup.
    """
    if hidden_path := _find_hidden_path(StoragePath(spark, path)):
        log.warning(
            "hidden names such as %s are not read until they are renamed", hidden_path
        )
    reader = spark.readStream.options(**ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines_df = reader.text(path, recursiveFileLookup=True)
    return lines_df.select(decode_utf8(F.col("value")).alias("line_text"))


def write_lines(df: DataFrame, folder: str, column: str = "line") -> None:
    """Write one column as unordered text shards without a header. The folder must not exist."""
    if not folder:
        raise ValueError("an output path is required")
    df.select(column).write.text(folder)


def _read_by_file_size(
    spark: SparkSession, path: str, small_bytes: int, relative_to: str | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return numbered lines of small files, and unnumbered lines of any large or compressed files."""
    if hidden_path := _find_hidden_path(StoragePath(spark, path)):
        raise ValueError(
            f"Spark cannot read {hidden_path}; rename it, or leave it out by a glob"
        )
    # Spark pushes ``_metadata`` filters down to the file listing, without opening any files.
    is_small = F.col("_metadata.file_size") <= small_bytes
    is_small &= ~F.col("_metadata.file_name").rlike(_COMPRESSED)
    file_path = _file_path(spark, relative_to).alias("file_path")

    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    body = decode_utf8(F.col("content")).alias("body")
    small_df = _split_lines(files_df.filter(is_small).select(file_path, body))
    if files_df.filter(~is_small).isEmpty():
        return small_df, None
    large_df = spark.read.text(path, recursiveFileLookup=True).filter(~is_small)
    return small_df, large_df.select(
        file_path,
        F.col("_metadata.file_block_start").alias("split_start"),
        decode_utf8(F.col("value")).alias("line_text"),
    )


def _find_hidden_path(pattern: StoragePath) -> str | None:
    """Find a path at or below ``pattern`` that Spark would skip, ignoring job artifacts."""
    globs = [pattern]
    while matches := [
        path for paths in parallel_map(StoragePath.matches, globs) for path in paths
    ]:
        for path in matches:
            if path.rpartition("/")[2].startswith(
                HIDDEN_PREFIXES
            ) and not _JOB_ARTIFACT_PATTERN.search(path):
                return path
        if len(matches) <= _MAX_BRANCHES and not any(
            map(_GLOB_METACHAR_PATTERN.search, matches)
        ):
            globs = [StoragePath(pattern.spark, path) for path in matches]
        globs = [parent / "*" for parent in globs]
    return None


def _split_lines(files_df: DataFrame) -> DataFrame:
    body = F.col("body")
    text = F.when(
        body.startswith(_BYTE_ORDER_MARK), F.substr(body, F.lit(2))
    ).otherwise(body)
    split_df = files_df.select(
        "file_path", F.split(text, "\r\n|\r|\n", -1).alias("pieces")
    )
    # The array is never empty; posexplode_outer avoids a size check that would split twice.
    exploded_df = split_df.select(
        "file_path",
        F.size("pieces").alias("n_pieces"),
        F.posexplode_outer("pieces").alias("index", "line_text"),
    )
    return (
        exploded_df.withColumn("line_no", F.col("index").cast("long") + 1)
        .filter("line_no < n_pieces OR line_text != ''")
        .select("file_path", "line_no", "line_text")
    )


def _number_lines(lines_df: DataFrame) -> DataFrame:
    """Number lines within each file split, offset by the line count of the preceding splits."""
    split_key = ["file_path", "split_start"]
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    offset = F.sum("count").over(cumulative_window) - F.col("count")
    offsets_df = (
        lines_df.groupBy(*split_key)
        .count()
        .select(*split_key, offset.alias("lines_before"))
    )
    row_in_split = F.row_number().over(
        Window.partitionBy(*split_key).orderBy("read_order")
    )
    return (
        lines_df.withColumn("read_order", F.monotonically_increasing_id())
        .join(offsets_df, split_key)
        .select(
            "file_path",
            (F.col("lines_before") + row_in_split).alias("line_no"),
            "line_text",
        )
    )


def _file_path(spark: SparkSession, relative_to: str | None) -> Column:
    # Escape plus signs: url_decode uses HTML form encoding and would turn them into spaces.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    if relative_to is None:
        return path
    root = StoragePath(spark, relative_to).absolute() + "/"
    return F.when(
        path.startswith(root), F.substr(path, F.lit(len(root) + 1))
    ).otherwise(path)
