"""Exact substring deduplication using a suffix array built from a prefix-free parse.

A byte window is a duplicate if an adjacent entry in the corpus suffix array starts with the same
window. All occurrences are removed. The array is distributed and built only for unresolved runs:

1. Texts are parsed, and each phrase's run of windows is shuffled as a pair of hashes. A run with
   a unique core has no duplicates, and runs with identical contexts are full duplicates. This
   resolves unique text and the interior of every duplicate span without shuffling any text.
2. The unresolved runs lie at span boundaries. Their bytes are fetched, and within each block the
   suffix arrays of their dictionary and their parse are combined into corpus suffix order.
3. A core with more runs than fit in one block is salted across several blocks, and the distinct
   windows from each block are then merged.

Texts are treated as UTF-8 bytes, and null as empty. A match never crosses a text boundary, but may
occur within one text and overlap itself. Duplicate rows match each other. Ids may be null or
non-unique, since rows are keyed by id and text hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybrook.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    lengths_to_segment_ids,
    configure_arrow_batch_size,
    concat_ranges,
    run_start_mask,
    slice_batches,
)
from tallybrook.llm.corpus import hash_bucket, text_or_empty
from tallybrook.llm.prefix_free import TRIGGER_BYTES, Runs, parse, sort_windows
from tallybrook.operators.groups import semi_join_keys
from tallybrook.session import stored

MIN_BYTES = 200
BLOCK_RUNS = 1024

_ROW_KEY = ["row_id", "text_hash"]
_WINDOW_COLUMNS = [*_ROW_KEY, "start", "n_windows"]
_WINDOWS_SCHEMA = "row_id BIGINT, text_hash INT, start BIGINT, n_windows BIGINT"


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_runs: int = BLOCK_RUNS
) -> DataFrame:
    """Return ``(doc, spans)`` per row: its columns as a struct and its duplicate byte ranges.

    ``spans`` is a sorted list of the maximal ``(start, end)`` ranges covered by substrings of
    ``min_bytes`` that also occur at another position. ``block_runs`` does not affect the result.
    """
    if min_bytes < 2 * TRIGGER_BYTES:
        raise ValueError(f"repeats must be at least {2 * TRIGGER_BYTES} bytes long")
    configure_arrow_batch_size(docs.sparkSession)
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("row_id")
    text_hash = F.hash(text_or_empty()).alias("text_hash")
    texts = docs.select(row_id, text_hash, text_or_empty().cast("binary").alias("text"))

    runs = stored(_find_shared_runs(texts, min_bytes), "parse")
    boundary_windows = _find_boundary_repeats(
        runs.filter("in_doubt"), texts, min_bytes, block_runs
    )
    windows = (
        runs.filter("repeats").select(_WINDOW_COLUMNS).unionByName(boundary_windows)
    )
    spans = stored(_merge_windows_to_spans(windows, min_bytes), "spans")
    return (
        docs.select(row_id, text_hash, F.struct("*").alias("doc"))
        .join(spans, _ROW_KEY, "left")
        .select("doc", F.coalesce("spans", F.array()).alias("spans"))
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove duplicate substrings from each row's ``text``.

    A multi-byte character split by a span boundary is removed entirely. Rows emptied by the
    removal are dropped; rows without duplicates, including null and empty texts, are unchanged.
    """
    has_spans = F.size("spans") > 0
    text_bytes = F.when(has_spans, F.col("doc.text").cast("binary"))
    # Marked nondeterministic only to stop Spark from evaluating the UDF again for the filter.
    remainder = F.arrow_udf(_remove_spans_as_text, "string").asNondeterministic()(
        text_bytes, "spans"
    )
    text = F.when(has_spans, F.col("remainder")).otherwise(F.col("doc.text"))
    return (
        find_repeats(docs, min_bytes)
        .withColumn("remainder", remainder)
        .filter(~has_spans | (F.col("remainder") != ""))
        .select(F.col("doc").withField("text", text).alias("doc"))
        .select("doc.*")
    )


def with_kept_bytes(doc_spans: DataFrame) -> DataFrame:
    """Add ``kept``, the concatenated bytes outside the spans, to :func:`find_repeats` output."""
    text = F.coalesce("doc.text", F.lit("")).cast("binary")
    return doc_spans.withColumn(
        "kept", F.arrow_udf(_remove_spans_as_bytes, "binary")(text, "spans")
    )


def _find_shared_runs(texts: DataFrame, length: int) -> DataFrame:
    """Find runs sharing a core: full duplicates (``repeats``), unresolved (``in_doubt``) or both."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            # Parse long texts in chunks that overlap, so each window fits in exactly one chunk.
            for offset in range(
                0, pc.max(pc.binary_length(batch["text"])).as_py(), SLICE_BYTES
            ):
                chunks = pc.binary_slice(
                    batch["text"], offset, offset + SLICE_BYTES + length - 1
                )
                runs = parse(chunks, length)
                yield from _compare_runs_in_batch(
                    batch, runs._replace(start=runs.start + offset)
                )

    schema = (
        f"{_WINDOWS_SCHEMA}, head_bytes BIGINT, core BIGINT, context BIGINT, lane BIGINT, "
        "repeats BOOLEAN, in_doubt BOOLEAN"
    )
    by_core = Window.partitionBy("core", "lane")
    is_representative = F.col("lane") == 0
    contexts_differ = F.min("context").over(by_core) != F.max("context").over(by_core)
    is_unresolved = F.col("in_doubt") | is_representative & (
        contexts_differ | F.max("in_doubt").over(by_core)
    )
    is_duplicate = F.col("repeats") | is_representative & ~contexts_differ & (
        F.count("*").over(by_core) > 1
    )
    return (
        texts.mapInArrow(parse_batches, schema)
        .withColumns({"repeats": is_duplicate, "in_doubt": is_unresolved})
        .filter("repeats OR in_doubt")
        .drop("context", "lane")
    )


def _compare_runs_in_batch(
    batch: pa.RecordBatch, runs: Runs
) -> Iterator[pa.RecordBatch]:
    """Compare the runs within one batch before the shuffle.

    Only one representative run per core is then compared across batches, with salt (``lane``) 0.
    The rest are already classified and get other salts, so common substrings do not cause skew.
    """
    runs = runs.take(np.lexsort((runs.context, runs.core)))
    is_new_core = run_start_mask(runs.core)
    is_new_context = run_start_mask(runs.core, runs.context)
    has_duplicate = ~np.roll(is_new_context, -1)[is_new_context]
    is_representative = is_new_core[is_new_context]
    contexts_differ = ~(is_representative & np.roll(is_representative, -1))
    yield _runs_to_record_batch(
        batch,
        runs.take(is_new_context),
        is_representative,
        has_duplicate,
        contexts_differ,
    )

    # The remaining duplicates need no further comparison, so merge adjacent ones for the shuffle.
    duplicates = runs.take(~is_new_context)
    duplicates = duplicates.take(np.lexsort((duplicates.start, duplicates.text)))
    offsets = lengths_to_offsets(duplicates.n_windows)
    group_starts = np.flatnonzero(
        run_start_mask(duplicates.text, duplicates.start - offsets[:-1])
    )
    merged_runs = duplicates.take(group_starts)._replace(
        n_windows=np.diff(offsets[group_starts], append=offsets[-1])
    )
    all_false = np.zeros(len(group_starts), bool)
    yield _runs_to_record_batch(batch, merged_runs, all_false, ~all_false, all_false)


def _runs_to_record_batch(
    batch: pa.RecordBatch,
    runs: Runs,
    is_representative: np.ndarray,
    is_duplicate: np.ndarray,
    is_unresolved: np.ndarray,
) -> pa.RecordBatch:
    row_keys = batch.select(_ROW_KEY).take(runs.text)
    salt = (row_keys["text_hash"].to_numpy() + np.arange(len(row_keys))) % 2**15 + 1
    return pa.record_batch(
        {name: row_keys[name] for name in _ROW_KEY}
        | {name: column for name, column in runs._asdict().items() if name != "text"}
        | {
            "lane": np.where(is_representative, 0, salt),
            "repeats": is_duplicate,
            "in_doubt": is_unresolved,
        }
    )


def _find_boundary_repeats(
    runs: DataFrame, texts: DataFrame, length: int, block_runs: int
) -> DataFrame:
    """Find duplicate windows in the unresolved runs using their suffix array."""
    n_blocks = max(1, runs.count() // block_runs)
    n_salts = F.ceil(F.count("*") / block_runs).alias("n_parts")
    skewed_cores = stored(
        runs.groupBy("core").agg(n_salts).filter("n_parts > 1"), "large-cores"
    )
    salt = hash_bucket(F.coalesce("n_parts", F.lit(1)), *_ROW_KEY, "start")
    run_struct = F.struct(
        "start",
        "n_windows",
        "head_bytes",
        hash_bucket(n_blocks, "core", salt).alias("block"),
        F.col("n_parts").isNotNull().alias("is_spread"),
    )
    runs_by_row = runs.join(skewed_cores, "core", "left").groupBy(_ROW_KEY)
    runs_by_row = stored(
        runs_by_row.agg(F.collect_set(run_struct).alias("runs")), "wanted-runs"
    )

    schema = (
        f"{_WINDOWS_SCHEMA}, block BIGINT, is_spread BOOLEAN, head BINARY, tail BINARY"
    )
    candidates = (
        semi_join_keys(texts, runs_by_row.select("row_id"))
        .join(runs_by_row, _ROW_KEY)
        .mapInArrow(
            lambda batches: (
                _extract_contexts(batch, length) for batch in slice_batches(batches)
            ),
            schema,
        )
        .groupBy("block")
        .applyInArrow(
            lambda block: _find_block_repeats(block, length),
            f"{_WINDOWS_SCHEMA}, tag BINARY",
        )
    )
    # Confirmed duplicates have a null tag, so salt them by position to avoid null-key skew.
    null_salt = F.when(F.col("tag").isNull(), F.xxhash64(*_ROW_KEY, "start"))
    blocks_per_tag = F.count("*").over(Window.partitionBy("tag", null_salt))
    return (
        candidates.withColumn("n", blocks_per_tag)
        .filter("tag IS NULL OR n > 1")
        .select(_WINDOW_COLUMNS)
    )


def _extract_contexts(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Explode ``runs`` into one row per run, with its context split into ``head`` and ``tail``."""
    runs = batch["runs"].flatten()
    parent_idx = batch["runs"].value_parent_indices()
    texts = batch["text"].to_pylist()
    start = runs.field("start").to_numpy()
    head_end = start + runs.field("head_bytes").to_numpy()
    end = start + runs.field("n_windows").to_numpy() - 1 + length
    bounds = list(
        zip(parent_idx.to_pylist(), start.tolist(), head_end.tolist(), end.tolist())
    )
    return pa.record_batch(
        {name: batch[name].take(parent_idx) for name in _ROW_KEY}
        | {
            name: runs.field(name)
            for name in ("start", "n_windows", "block", "is_spread")
        }
        | {"head": [texts[row][start:head_end] for row, start, head_end, _ in bounds]}
        | {"tail": [texts[row][head_end:end] for row, _, head_end, end in bounds]}
    )


def _find_block_repeats(block: pa.Table, length: int) -> pa.Table:
    """Return a block's duplicate window ranges, plus hashes (``tag``) for cross-block matching."""
    heads = block["head"].combine_chunks()
    tails = block["tail"].combine_chunks()
    n_windows = block["n_windows"].to_numpy()
    run_idx = lengths_to_segment_ids(n_windows)
    offset_in_run = concat_ranges(0, n_windows)
    order, equals_previous = sort_windows(heads, tails, n_windows, length)

    duplicate_idx = np.sort(order[equals_previous | np.roll(equals_previous, -1)])
    group_starts = np.flatnonzero(
        run_start_mask(
            run_idx[duplicate_idx], duplicate_idx - np.arange(len(duplicate_idx))
        )
    )
    group_sizes = np.diff(group_starts, append=len(duplicate_idx))

    distinct_idx = order[~equals_previous]
    distinct_idx = distinct_idx[block["is_spread"].to_numpy()[run_idx[distinct_idx]]]
    contexts = [head + tail for head, tail in zip(heads.to_pylist(), tails.to_pylist())]
    window_hashes = [
        xxhash.xxh3_128_digest(contexts[i][start : start + length])
        for i, start in zip(
            run_idx[distinct_idx].tolist(), offset_in_run[distinct_idx].tolist()
        )
    ]

    window_idx = np.concatenate([duplicate_idx[group_starts], distinct_idx])
    return pa.table(
        {name: block[name].take(run_idx[window_idx]) for name in _ROW_KEY}
        | {
            "start": block["start"].to_numpy()[run_idx[window_idx]]
            + offset_in_run[window_idx],
            "n_windows": np.concatenate([group_sizes, np.ones_like(distinct_idx)]),
            "tag": pa.array([None] * len(group_starts) + window_hashes, pa.binary()),
        }
    )


def _merge_windows_to_spans(windows: DataFrame, length: int) -> DataFrame:
    """Merge each text's overlapping or adjacent duplicate windows into disjoint spans."""
    window_spec = Window.partitionBy(_ROW_KEY).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.withColumn("end", F.col("start") + F.col("n_windows") + (length - 1))
        .withColumn("after_gap", F.col("start") > max_previous_end)
        .withColumn("span", F.count_if("after_gap").over(window_spec))
        .groupBy(*_ROW_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(_ROW_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _split_around_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    """Yield the byte segments outside the spans of each text."""
    for text, text_spans in zip(texts.fill_null(b"").to_pylist(), spans.to_pylist()):
        starts, ends = [span["start"] for span in text_spans], [
            span["end"] for span in text_spans
        ]
        yield [text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])]


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _split_around_spans(texts, spans)), pa.binary())


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    decoded = (
        (segment.decode(errors="ignore") for segment in segments)
        for segments in _split_around_spans(texts, spans)
    )
    return pa.array(map("".join, decoded), pa.string())
