import random
import re
from itertools import zip_longest

import pytest
import xxhash
from pyspark.sql import functions as F

from tallybrook.llm.fingerprints import (
    to_hex,
    hamming_similarity,
    simhash,
    find_hamming_neighbours,
)
from tests.building import make_single_column_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.texts import (
    documents,
    generate_text,
    replace_words,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = [
        word.encode() for word in re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    ]
    bit_weights = [0] * 64
    for word, next_word in zip_longest(words, words[1:], fillvalue=b""):
        term_hash = xxhash.xxh64_intdigest(word, 42)
        term_hash = (
            xxhash.xxh64_intdigest(next_word, term_hash) if next_word else term_hash
        )
        for bit in range(64):
            bit_weights[bit] += min(len(word + next_word), 24) * (
                1 if term_hash >> bit & 1 else -1
            )
    return f"{sum(2**bit for bit in range(64) if bit_weights[bit] > 0):016x}"


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_simhash_matches_reference_implementation(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, "ab ab"),
        (6, "x" * 99 + " Éa b"),
    ]
    rows += [
        (7, generate_text(1, 500)),
        (7, generate_text(2, 50)),
        (None, generate_text(1, 500)),
        (8, generate_text(3, 70_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + rows[-4:]), "words", "term", "fingerprint"
    )
    actual = simhash(docs).select("doc_id", to_hex(F.col("fingerprint")))
    assert_rows(actual, [(doc_id, reference_simhash(text)) for doc_id, text in rows])


def test_hamming_distance_increases_with_edit_size(spark):
    text = generate_text(4, 2000)
    texts = [
        text,
        replace_words(text, 1, 2),
        replace_words(text, 2, 300),
        generate_text(5, 2000),
    ]
    fingerprints = dict(collect_rows(simhash(documents(spark, texts))))
    assert (
        distance(fingerprints[0], fingerprints[1])
        <= 3
        < distance(fingerprints[0], fingerprints[2])
        < 23
    )
    assert distance(fingerprints[0], fingerprints[3]) > 23
    similarity = hamming_similarity(F.lit(-1).cast("long"), F.lit(2**48 - 1))
    assert_rows(spark.range(1).select(similarity), [(0.75,)])


@pytest.mark.parametrize("radius, chunk_size", [(0, 256), (3, 256), (3, 4), (5, 16)])
def test_finds_each_hamming_neighbour_exactly_once(spark, radius, chunk_size):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(2**bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(400)
    )
    values = [(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks]
    actual = find_hamming_neighbours(
        make_single_column_df(spark, "fingerprint BIGINT", [*values, None]),
        radius,
        chunk_size,
    )
    expected = [
        (a, b) for a in set(values) for b in set(values) if 0 < distance(a, b) <= radius
    ]
    assert_rows(actual.select("fingerprint", F.explode("neighbours")), expected)


def test_empty_table(spark):
    assert find_hamming_neighbours(simhash(documents(spark, []))).isEmpty()
