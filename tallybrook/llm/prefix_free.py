"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on the parse.

A trigger is a sequence of eight bytes whose rolling hash is divisible by a modulus, and a phrase
extends from one trigger to the end of the next. Every text suffix is then a phrase suffix followed
by a suffix of the parse. No such phrase suffix is a proper prefix of another, so text suffixes sort
first by the phrase suffix's rank in the phrase dictionary, then by the parse suffix.

Only the first ``length`` bytes of each suffix, its window, matter for finding repeats.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tallybrook.llm.batches import (
    flatten_bytes,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)

TRIGGER_BYTES = 8
# The modulus is 2 to this power, which is also the mean distance between triggers.
_MODULUS_BITS = 5
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of windows that start at consecutive bytes of one phrase; each window is in one run.

    A run's context is the byte range covered by its windows. Its head is the first ``head_bytes``
    of the context, up to the end of the phrase. ``core`` is a hash of bytes around the trigger
    that all its windows contain, so equal windows always belong to runs with the same core.
    """

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    head_bytes: np.ndarray
    core: np.ndarray
    context: np.ndarray

    def take(self, indexer: np.ndarray) -> "Runs":
        return Runs(*(column[indexer] for column in self))


def parse(texts: pa.Array, length: int) -> Runs:
    """Group all windows of the given texts into runs.

    A window can lie mostly after or mostly before the end of its first trigger, which gives up
    to two runs per phrase. A window that contains no trigger forms a singleton run.
    """
    data, offsets = flatten_bytes(texts)
    triggers = _find_triggers(data, offsets)
    text_idx = np.searchsorted(offsets, triggers, "right") - 1
    trigger_end = triggers + TRIGGER_BYTES
    half_length = length // 2
    low = np.concatenate([[0], triggers + 1])[:-1]
    high = np.maximum(low, np.minimum(triggers, offsets[text_idx + 1] - length) + 1)
    left_start = np.clip(trigger_end - length, low, high)
    right_start = np.clip(trigger_end - half_length, low, high)

    singleton_start = concat_ranges(low, left_start - low)
    singleton_end = singleton_start + length
    # Per run type: text index, first window, last window, head end, core start and core end.
    run_types = [
        (
            text_idx,
            right_start,
            high - 1,
            trigger_end,
            triggers,
            trigger_end - half_length + length,
        ),
        (
            text_idx,
            left_start,
            right_start - 1,
            trigger_end,
            trigger_end - half_length - 1,
            trigger_end,
        ),
        (
            np.repeat(text_idx, left_start - low),
            singleton_start,
            singleton_start,
            singleton_end,
            singleton_start,
            singleton_end,
        ),
    ]
    columns = np.concatenate([np.array(run_type) for run_type in run_types], axis=1)
    text_idx, first, last, head_end, core_start, core_end = columns[
        :, columns[1] <= columns[2]
    ]
    content = data.tobytes()
    return Runs(
        text_idx,
        first - offsets[text_idx],
        last - first + 1,
        head_end - first,
        _hash_ranges(content, core_start, core_end),
        _hash_ranges(content, first, last + length),
    )


def sort_windows(
    heads: pa.Array, tails: pa.Array, n_windows: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs' suffix array and a mask of entries whose window equals the previous one.

    Windows are numbered run by run. ``tails`` holds the rest of each context: the parse suffix
    after the head, expanded to bytes up to the end of the run's last window.
    """
    dictionary = heads.dictionary_encode()
    phrases, offsets = flatten_bytes(dictionary.dictionary)
    phrase_idx = dictionary.indices.to_numpy()
    run_idx = lengths_to_segment_ids(n_windows)
    suffix_starts = concat_ranges(offsets[phrase_idx], n_windows)
    phrase_suffix_rank = suffix_ranks(phrases, offsets)[suffix_starts]
    phrase_suffix_bytes = offsets[phrase_idx + 1][run_idx] - suffix_starts

    parse_rank, tail_lcp = _sort_tails(tails, length)
    order = np.argsort(phrase_suffix_rank * len(tails) + parse_rank[run_idx])

    equals_previous = ~run_start_mask(phrase_suffix_rank[order])
    tie_idx = np.flatnonzero(equals_previous)
    previous_rank = parse_rank[run_idx[order[tie_idx - 1]]]
    current_rank = parse_rank[run_idx[order[tie_idx]]]
    lcp = phrase_suffix_bytes[order[tie_idx]] + _range_minima(
        tail_lcp, previous_rank, current_rank
    )
    equals_previous[tie_idx] = lcp >= length
    return order, equals_previous


def suffix_ranks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rank all suffixes of several strings by prefix doubling; equal suffixes share a rank."""
    lengths = np.diff(offsets)
    suffix_lengths = np.repeat(offsets[1:], lengths) - np.arange(len(data))
    ranks = data.astype(np.int64) + 1
    prefix_length = 1
    while prefix_length < lengths.max():
        pairs = ranks << 32 | np.where(
            suffix_lengths > prefix_length, np.roll(ranks, -prefix_length), 0
        )
        order = np.argsort(pairs)
        ranks[order] = np.cumsum(run_start_mask(pairs[order]))
        prefix_length *= 2
    return ranks


def _find_triggers(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return trigger start offsets, including an end-of-text sentinel that no window contains."""
    padded = np.concatenate([data, np.zeros(TRIGGER_BYTES, np.uint8)])
    # Reading eight bytes as one integer is equivalent to a base-256 polynomial hash.
    rolling_hash = np.ndarray(len(data), "<u8", padded, strides=1)
    is_trigger = rolling_hash * _MULTIPLIER < 2 ** (64 - _MODULUS_BITS)
    is_trigger[offsets[offsets > 0] - 1] = True
    return np.flatnonzero(is_trigger)


def _hash_ranges(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    chunks = map(content.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(starts))
    return hashes.view(np.int64)


def _sort_tails(tails: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each tail's rank and the longest common prefix (LCP) lengths of adjacent sorted tails.

    Padding is safe because no window is compared beyond the end of its own tail.
    """
    padded = np.array(tails.to_pylist(), f"S{length}")
    order = np.argsort(padded)
    sorted_bytes = padded[order].view(np.uint8).reshape(-1, length)
    mismatches = sorted_bytes[1:] != sorted_bytes[:-1]
    return np.argsort(order), np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), length
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return ``min(values[start:end])`` per range, using a sparse table built level by level."""
    minima = np.zeros(len(starts), values.dtype)
    width = 1
    while len(values):
        level_mask = (ends - starts) // width == 1
        minima[level_mask] = np.minimum(
            values[starts[level_mask]], values[ends[level_mask] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
