"""Batch tokenization that encodes each distinct word only once."""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallybrook.llm.batches import flatten_bytes, lengths_to_offsets, unflatten_bytes

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 600_000
# Longer runs without whitespace rarely repeat, so they are not worth caching.
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 4096


def read_tokenizer(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Read a tokenizer definition from a local directory, which defaults to ``TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Batch encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges a word with the whitespace that follows it, so texts are
    split at those boundaries and each segment's token ids are stored in ``cache``. Other
    tokenizers receive whole texts.
    """

    def __init__(self, definition: str, cache: dict[str, pa.Array] | None = None):
        self._definition = definition
        self._memory = {} if cache is None else cache
        for column in ("words", "ids"):
            self._memory.setdefault(column, pa.array([], pa.binary()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._splits_at_words:
            is_boundary[_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = unflatten_bytes(data, boundaries).dictionary_encode()
        encoded, offsets = flatten_bytes(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        text_ends = offsets[np.searchsorted(boundaries, text_offsets)]
        return encoded.view(ID_TYPE), text_ends // ID_TYPE.itemsize

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_at_words(self) -> bool:
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.rstrip or token.content.split() != [token.content]
                for token in added
            )
        )

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token ids as bytes, encoding only the cache misses."""
        words = self._memory["words"]
        ids = self._memory["ids"]
        matches = pc.index_in(words, segments).fill_null(-1).to_numpy()
        indices = np.full(len(segments), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = segments.filter(indices < 0)
        indices[indices < 0] = len(ids) + np.arange(len(misses))
        chunks = (
            misses.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        all_ids = pa.concat_arrays([ids, *map(self._encode_each, chunks)])

        # Common words are seen early, so the cache needs no eviction.
        is_cacheable = pc.binary_length(misses).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        if len(
            to_cache := np.flatnonzero(is_cacheable)[: WORD_CACHE_SIZE - len(words)]
        ):
            self._memory.update(
                words=pa.concat_arrays([words, misses.take(to_cache)]),
                ids=pa.concat_arrays([ids, all_ids.take(len(ids) + to_cache)]),
            )
        return all_ids.take(indices)

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        words = [
            seg.decode(errors="replace")
            for seg in segments.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return unflatten_bytes(
            np.array(encoding.ids, ID_TYPE),
            lengths_to_offsets(counts) * ID_TYPE.itemsize,
        )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces and line feeds that follow a known non-whitespace character."""
    spaces = np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A)) + 2
    last = data[spaces - 1]
    second_last = data[spaces - 2]
    # In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
    may_be_space = (last >= 0x80) & np.isin(second_last, [0x80, 0x81, 0x9A, 0xA0, 0xC2])
    return spaces[(last > 0x20) & ~may_be_space]
