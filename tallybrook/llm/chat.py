"""Build training transcripts from chat event logs.

A log has rows of ``(conv_id, turn, seq, kind, role, text)``. The events of a turn are applied in
``seq`` order according to their ``kind``:

``message``     starts a message; all messages in a turn are kept, including duplicates
``delta``       appends streamed text to the turn's latest message
``edit``        replaces that message's text
``regenerate``  replaces the text and discards events previously logged for later turns

A turn is rendered as ``<turn>role<text>text</turn>`` plus a newline. Backslashes and these three
tags are escaped in roles and texts, which prevents turn injection and allows lossless parsing.

Null roles and texts become empty strings, and null turns sort last; ties are broken by role, then
text. Rows with a null ``conv_id`` form one conversation. Events other than ``message`` are
deduplicated, and start a message if the turn has none. Unknown kinds are ignored.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybrook.llm.corpus import sanitize_utf8

EVENT_KINDS = ("message", "delta", "edit", "regenerate")
TRAINED_ROLE = "assistant"
SEGMENT_TURNS = 256

_ESCAPE_PATTERN = re.compile(r"(?=\\)|(?<=<)(?=/?turn>|text>)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)")
_TURN_PATTERN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)
_ROWS_PER_BATCH = 256

_SEGMENT_SCHEMA = (
    "conv_id BIGINT, segment BIGINT, formatted STRING, "
    "loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)
_AUDIT_SCHEMA = (
    "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, "
    "formatted_chars BIGINT"
)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed ``(conv_id, turn, role, text)`` rows to a log of ``message`` events."""
    kind = F.lit("message").alias("kind")
    return turns.select(
        "conv_id", "turn", F.col("turn").alias("seq"), kind, "role", "text"
    )


def format_chats(events: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Render the final messages of an event log as ``(conv_id, segment, formatted, loss_spans)``.

    Each segment covers ``segment_turns`` turns, so very long conversations are split across tasks.
    The full transcript is the segments concatenated in order, nulls last. ``loss_spans`` holds the
    ``(start, end)`` code point offsets of the assistant's text in ``formatted``.
    """
    event_log = events.where(F.col("kind").isin(*EVENT_KINDS)).select(
        *(F.col(name).cast("long") for name in ("conv_id", "turn", "seq")),
        F.expr(f"turn DIV {segment_turns:d}").alias("segment"),
        "kind",
        sanitize_utf8("role").alias("role"),
        sanitize_utf8().alias("text"),
    )
    sort_cols = [
        F.col("kind") != "rewind",
        *map(F.asc_nulls_last, ["turn", "seq", "role", "text", "kind"]),
    ]
    return _fold_sorted_groups(
        event_log.unionByName(
            _propagate_regenerations(event_log), allowMissingColumns=True
        ),
        ["conv_id", "segment"],
        sort_cols,
        lambda segment: _render_segment(_replay_events(segment)),
        _SEGMENT_SCHEMA,
    )


def audit_chats(segments: DataFrame) -> DataFrame:
    """Parse transcripts and return counts and SHA-256 digests for each conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers the unescaped text in the loss spans. Hashing is sequential, so a single task streams
    through each conversation, holding only a few segments in memory at a time.
    """
    return _fold_sorted_groups(
        segments,
        ["conv_id"],
        [F.asc_nulls_last("segment")],
        _audit_conversation,
        _AUDIT_SCHEMA,
    )


def escape(text: str) -> str:
    """Double each backslash and insert a backslash after the ``<`` of each transcript tag."""
    return _ESCAPE_PATTERN.sub(r"\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a transcript into one ``(role, text)`` pair per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def _propagate_regenerations(event_log: DataFrame) -> DataFrame:
    """Emit a ``rewind`` event per segment for the latest regeneration in earlier segments, if any."""
    window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("segment"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    last_regen_seq = F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias(
        "seq"
    )
    return (
        event_log.groupBy("conv_id", "segment")
        .agg(last_regen_seq)
        .withColumns(
            {"seq": F.max("seq").over(preceding_window), "kind": F.lit("rewind")}
        )
        .dropna(subset="seq")
    )


def _replay_events(events: Iterable[dict]) -> list[tuple[str, str]]:
    """Replay events sorted by ``turn`` and ``seq`` and return the final ``(role, text)`` pairs."""
    messages, last_regen_seq = [], float("-inf")
    for _, turn_events in groupby(
        events, lambda event: (event["kind"] == "rewind", event["turn"])
    ):
        min_valid_seq, chunks, previous_event = last_regen_seq, None, None
        for event in turn_events:
            kind, seq = event["kind"], event["seq"]
            is_stale = seq is not None and seq < min_valid_seq
            if kind in ("regenerate", "rewind") and seq is not None:
                last_regen_seq = max(last_regen_seq, seq)
            if (
                is_stale
                or kind == "rewind"
                or (kind != "message" and event == previous_event)
            ):
                continue
            if kind == "message" or chunks is None:
                messages.append((event["role"], chunks := []))
            elif kind != "delta":
                chunks.clear()
            chunks.append(event["text"])
            previous_event = event
    return [(role, "".join(chunks)) for role, chunks in messages]


def _render_segment(messages: Iterable[tuple[str, str]]) -> dict:
    turns, spans, offset = [], [], 0
    for role, text in messages:
        header = f"<turn>{escape(role)}<text>"
        body = escape(text)
        if role == TRAINED_ROLE:
            spans.append(
                {"start": offset + len(header), "end": offset + len(header) + len(body)}
            )
        turns.append(f"{header}{body}</turn>\n")
        offset += len(turns[-1])
    return {"formatted": "".join(turns), "loss_spans": spans}


def _audit_conversation(segments: Iterable[dict]) -> dict:
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for segment in segments:
        formatted = segment["formatted"]
        counts["formatted_chars"] += len(formatted)
        for role, text in parse_turns(formatted):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in segment["loss_spans"]:
            text = unescape(formatted[span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _fold_sorted_groups(
    df: DataFrame, key_cols: list[str], sort_cols: list, fold_fn, schema: str
) -> DataFrame:
    """Reduce each sorted group to one row with ``fold_fn``, without buffering the whole group."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for record in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        results = []
        for group_key, group in groupby(
            records, lambda record: {name: record[name] for name in key_cols}
        ):
            results.append(group_key | fold_fn(group))
            if len(results) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results = []
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return (
        df.repartition(*key_cols)
        .sortWithinPartitions(*key_cols, *sort_cols)
        .mapInArrow(fold_partition, schema)
    )
