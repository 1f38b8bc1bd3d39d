"""Vectorized shingling and sketching for batches of texts."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallybrook.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    splitmix64,
    unflatten_bytes,
    split_words,
)

_UNSET = np.iinfo(np.uint64).max
_STREAM_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MIN_PARITY_BITS = 1024
_WORDS_PER_BATCH = 2**18


class HashSets(NamedTuple):
    """Sorted sets of 64-bit hashes, concatenated in the flat ``elements`` array."""

    elements: np.ndarray
    sizes: np.ndarray

    def split(self) -> list[np.ndarray]:
        return np.split(self.elements, np.cumsum(self.sizes)[:-1])


def shingle_sets(texts: pa.Array, shingle_size: int) -> HashSets:
    """Return the distinct word shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words has one shingle; a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles do not cross text boundaries.
    offsets = lengths_to_offsets(words.counts + shingle_size)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = word_hashes[words.ids]
    hashes = padded
    for shift in range(1, shingle_size):
        hashes = hashes[:-1] * _STREAM_INCREMENT + padded[shift:]
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    shingles = splitmix64(hashes[concat_ranges(offsets[:-1], counts)])

    for start, end in pairwise(lengths_to_offsets(counts)):
        shingles[start:end].sort()
    set_ids = lengths_to_segment_ids(counts)
    is_first = run_start_mask(set_ids, shingles)
    return HashSets(
        shingles[is_first], np.bincount(set_ids[is_first], minlength=len(texts))
    )


def super_minhash(sets: HashSets, length: int) -> np.ndarray:
    """Compute a SuperMinHash signature (Ertl, 2017) of up to 256 slots for each set.

    Each element seeds a random permutation of the slots and assigns its j-th slot the value j plus
    a random fraction; each slot keeps its minimum. One element rarely supplies the minimum for many
    slots, which gives lower variance than MinHash. Each round is vectorized over all elements, and
    a set stops early once all its slots are filled, since later values can only be higher.
    """
    signatures = np.full((len(sets.sizes), length), _UNSET, np.uint64)
    rng_state = sets.elements
    set_ids = lengths_to_segment_ids(sets.sizes)
    permutations = permutation_offsets = None
    for rank in range(length):
        rng_state = rng_state + _STREAM_INCREMENT
        random_bits = splitmix64(rng_state)
        slots = rank + ((random_bits >> 40) * (length - rank) >> 24).astype(np.int64)
        if rank:
            swap_indices = permutation_offsets + slots
            slots = permutations[swap_indices]
            permutations[swap_indices] = permutations[permutation_offsets + rank]
        hash_values = (random_bits & (2**40 - 1)) | (rank << 40)
        np.minimum.at(signatures.reshape(-1), set_ids * length + slots, hash_values)

        is_active = (signatures == _UNSET).any(axis=1)[set_ids]
        rng_state = rng_state[is_active]
        set_ids = set_ids[is_active]
        if not len(rng_state):
            break
        if rank:
            permutation_offsets = permutation_offsets[is_active]
        else:
            # Large sets finish in the first round, so only small sets need permutation buffers.
            permutations = np.tile(np.arange(length, dtype=np.uint8), len(rng_state))
            permutation_offsets = np.arange(len(rng_state)) * length
            permutations[permutation_offsets + slots[is_active]] = 0
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature band to an LSH key, seeded by band index to keep bands distinct."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = splitmix64(keys ^ bands[:, :, row])
    return keys.view(np.int64)


def parity_bitmaps(sets: HashSets) -> pa.Array:
    """Build a parity bitmap for each set by flipping one bit per element.

    Shared elements flip the same bits, so the Hamming distance between two bitmaps is a lower
    bound on the size of the sets' symmetric difference. Widths are powers of two, with two to four
    bits per element and a minimum of ``_MIN_PARITY_BITS``.
    """
    widths = 2 ** np.ceil(np.log2(np.maximum(2 * sets.sizes, _MIN_PARITY_BITS))).astype(
        np.int64
    )
    offsets = lengths_to_offsets(widths)
    set_ids = lengths_to_segment_ids(sets.sizes)
    bit_indices = offsets[set_ids] + (
        sets.elements.view(np.int64) & (widths - 1)[set_ids]
    )
    return unflatten_bytes(
        np.packbits(np.bincount(bit_indices, minlength=offsets[-1]) & 1), offsets // 8
    )


def meets_jaccard_threshold(
    diff_size: np.ndarray, total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check Jaccard similarity >= ``threshold`` from the symmetric difference and summed sizes."""
    twice_intersection = total_size - diff_size
    twice_union = total_size + diff_size
    return (
        threshold.denominator * twice_intersection >= threshold.numerator * twice_union
    )


def candidate_pair_mask(
    sizes: np.ndarray, bitmaps: Sequence[bytes], threshold: Fraction
) -> np.ndarray:
    """Return an upper-triangular mask of the set pairs that pass the bitmap filter.

    Sets must be sorted by size. There are no false negatives: every pair that meets the Jaccard
    threshold is included.
    """
    is_candidate = np.zeros((len(sizes), len(sizes)), bool)
    bitmap_words = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
    widths = np.array([len(bitmap) for bitmap in bitmap_words])
    window_ends = np.searchsorted(
        sizes, sizes * threshold.denominator // threshold.numerator, "right"
    )
    for start, end in pairwise([*np.flatnonzero(run_start_mask(widths)), len(sizes)]):
        rows, cols = slice(start, end), slice(start, window_ends[end - 1])
        # XOR-folding a wider bitmap is equivalent to building it at this width.
        reshaped = (bitmap.reshape(-1, widths[start]) for bitmap in bitmap_words[cols])
        folded = np.stack(
            [np.bitwise_xor.reduce(bitmap) for bitmap in reshaped], axis=1
        )
        hamming_distances = np.zeros(is_candidate[rows, cols].shape, np.uint32)
        chunk_size = max(1, _WORDS_PER_BATCH // hamming_distances.size)
        for chunk in np.split(folded, range(chunk_size, len(folded), chunk_size)):
            bit_counts = np.bitwise_count(
                chunk[:, : end - start, None] ^ chunk[:, None]
            )
            hamming_distances += bit_counts.sum(axis=0, dtype=np.uint32)
        total_size = sizes[rows, None] + sizes[cols]
        is_candidate[rows, cols] = meets_jaccard_threshold(
            hamming_distances, total_size, threshold
        )
    return np.triu(is_candidate, 1)
