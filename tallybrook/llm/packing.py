"""Build padding-free training sequences by splitting documents into power-of-two lengths.

Each document is split into as many maximum-length pieces as fit, and the remainder follows the
binary decomposition of its length: 2,500 tokens give 1024, 1024, 256, 128, 64 and 4. Each piece is
its own sequence, and each batch is sampled from a single length bucket. This avoids both padding
and cross-document attention (Pouransari et al., 2024).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybrook.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    configure_arrow_batch_size,
    slice_batches,
    unflatten_bytes,
)
from tallybrook.llm.corpus import hash_bucket, text_or_empty
from tallybrook.llm.tokens import ID_TYPE, Encoder

MAX_TOKENS = 1024
END_ID = 0
# Salt values per bucket. Each is numbered independently, so no task processes a whole bucket.
_LANES = 2**16
_LANE_CAPACITY = 2**40


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Tokenize and split each row into ``(doc_id, start, length, doc_tokens, ids, ids_crc32)``.

    ``tokenizer`` is a definition for the ``tokenizers`` library. ``end_id`` is appended to each
    text, so a null or empty text yields one piece of length 1. ``ids`` holds little-endian
    unsigned 32-bit integers. Rows with a duplicate or null id are processed like any other.
    """
    if max_tokens < 1 or max_tokens.bit_count() != 1:
        raise ValueError("the longest sequence must be a power of two")
    configure_arrow_batch_size(docs.sparkSession)
    # Each worker reuses its copy of a broadcast value, so its tasks share the encoder cache.
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*encoder_broadcast.value)
        for batch in slice_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            doc_idx, lengths = _decompose_lengths(doc_tokens, max_tokens)
            piece_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": piece_offsets[:-1]
                    - lengths_to_offsets(doc_tokens)[doc_idx],
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": unflatten_bytes(ids, piece_offsets * ID_TYPE.itemsize),
                }
            )

    schema = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_batches, schema).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def bucket_pieces(pieces: DataFrame) -> DataFrame:
    """Assign each piece to its own sequence, with a unique ``sequence_id`` and ``offset`` 0.

    Sorting by id groups the pieces into length buckets, in pseudo-random order within each
    bucket. Ids are deterministic but not consecutive.
    """
    key_columns = ["doc_id", "start", "ids_crc32", "doc_tokens"]
    salted_bucket = F.bit_count(F.col("length") - 1) * _LANES + hash_bucket(
        _LANES, *key_columns
    )
    window_spec = Window.partitionBy(salted_bucket).orderBy(
        F.xxhash64(*key_columns), *key_columns
    )
    sequence_id = salted_bucket * _LANE_CAPACITY + (
        F.row_number().over(window_spec) - 1
    )
    return pieces.withColumns(
        {"sequence_id": sequence_id, "offset": F.lit(0).cast("long")}
    )


def pack_sequences(
    docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Build sequences for all documents. Write them partitioned by ``length`` for a data loader."""
    return bucket_pieces(tokenize_into_pieces(docs, tokenizer, max_tokens))


def _decompose_lengths(
    doc_tokens: np.ndarray, max_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's document index and length, longest first within each document."""
    powers = max_tokens >> np.arange(max_tokens.bit_length())
    counts = doc_tokens[:, None] // powers
    counts[:, 1:] %= 2
    return lengths_to_segment_ids(counts.sum(axis=1)), np.repeat(
        np.tile(powers, len(counts)), counts.ravel()
    )
