import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallybrook.llm import queries
from tallybrook.llm.batches import splitmix64
from tallybrook.llm.components import find_component_roots
from tallybrook.llm.minhash import (
    HashSets,
    parity_bitmaps,
    candidate_pair_mask,
    super_minhash,
)
from tallybrook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.building import make_df
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.texts import (
    documents,
    generate_text,
    replace_words,
    with_conflicting_columns,
    words,
)


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_near_duplicates(texts, threshold_percent):
    shingle_sets = dict(enumerate(map(shingles, texts)))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b))
    ]
    roots = reference_connected_components(shingle_sets, edges)
    return [(i, len(shingle_sets[i]), roots[i], roots[i] == i) for i in shingle_sets]


def as_sets(hash_arrays):
    return HashSets(
        np.concatenate(hash_arrays).astype(np.uint64),
        np.array([len(hashes) for hashes in hash_arrays]),
    )


def random_elements(seed, count):
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


def test_early_stopping_matches_exhaustive_signature():
    length = 16

    def compute_exhaustive_signature(elements):
        signature = [2**64] * length
        for element in elements.tolist():
            slots = list(range(length))
            for rank in range(length):
                state = (element + (rank + 1) * 0x9E3779B97F4A7C15) % 2**64
                random_bits = int(splitmix64(np.array([state], np.uint64))[0])
                swap_index = rank + ((random_bits >> 40) * (length - rank) >> 24)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                signature[slots[rank]] = min(
                    signature[slots[rank]], rank << 40 | random_bits % 2**40
                )
        return signature

    hash_arrays = [random_elements(size, size) for size in (1, 2, 7, 40, 300)]
    assert super_minhash(as_sets(hash_arrays), length).tolist() == [
        compute_exhaustive_signature(hashes) for hashes in hash_arrays
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = [random_elements(seed, 60) for seed in range(600)]
    left = super_minhash(as_sets([union[:45] for union in unions]), 160)
    right = super_minhash(as_sets([union[15:] for union in unions]), 160)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / 160


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives():
    pool = random_elements(0, 700)
    rng = random.Random(0)
    hash_arrays = [pool[rng.randrange(60) : rng.randrange(220, 700)] for _ in range(90)]
    hash_arrays.sort(key=len)
    hash_sets = as_sets(hash_arrays)
    mask = candidate_pair_mask(
        hash_sets.sizes, parity_bitmaps(hash_sets).to_pylist(), Fraction(4, 5)
    )
    candidate_pairs = set(zip(*np.nonzero(mask)))
    pairs = combinations(enumerate(map(set, hash_arrays)), 2)
    similar_pairs = {
        (i, j) for (i, a), (j, b) in pairs if 5 * len(a & b) >= 4 * len(a | b)
    }
    assert similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < 1.2 * len(similar_pairs)


def test_finds_component_roots_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    pairs = [*zip(path, path[1:]), *((900, leaf) for leaf in range(200, 260))]
    edges = make_df(
        spark, "node BIGINT, parent BIGINT", [(max(pair), min(pair)) for pair in pairs]
    )
    roots = reference_connected_components(
        {node for pair in pairs for node in pair}, pairs
    )
    assert_rows(
        find_component_roots(edges),
        [pair for pair in roots.items() if pair[0] != pair[1]],
    )


@pytest.mark.parametrize("block_size", [3, 256])
def test_duplicate_groups_match_brute_force(spark, block_size):
    original = generate_text(1, 200)
    sliding_window_words = words(2, 400)
    passage = generate_text(3, 90)
    texts = [replace_words(original, seed, seed % 7) for seed in range(70)]
    texts += [
        " ".join(sliding_window_words[start : start + 150])
        for start in range(0, 200, 10)
    ]
    texts += [
        f"{passage} {generate_text(f'tail {seed}', seed)}" for seed in range(1, 30)
    ]
    texts += [generate_text(4, 50)] * 40 + [
        generate_text(f"alone {seed}", 60) for seed in range(20)
    ]
    random.Random(5).shuffle(texts)
    actual = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(0.85, block_size=block_size)
    )
    assert_rows(actual, brute_force_near_duplicates(texts, 85))


def test_short_empty_long_and_borderline_texts(spark):
    long_text = generate_text(6, 350_000)
    borderline = words(7, 24)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\x0b\x0cTWO ",
        "two one",
        "one two one",
    ]
    texts += [
        "É a",
        "é a",
        "a\xa0b",
        "a b",
        "x " * 50,
        "x " * 5,
        "x " * 4,
        long_text,
        long_text + " end",
    ]
    texts += [" ".join(borderline), " ".join(borderline[:21]), " ".join(borderline[4:])]
    actual = find_near_duplicates(documents(spark, texts), SimilarityConfig(0.85))
    assert_rows(actual, brute_force_near_duplicates(texts, 85))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(8, 120)
    other_text = generate_text(9, 40)
    rows = [
        (5, text),
        (5, text),
        (-2, other_text),
        (3, other_text),
        (9, replace_words(text, 1, 1)),
    ]
    rows += [(None, text), (None, text), (7, None), (8, "")]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "component_id", "count"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id", "text"), [rows[0], rows[2], *rows[5:]])


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    actual = queries.near_duplicate_groups(spark, data_dir)
    assert_matches_sql(actual, queries.NEAR_DUPLICATE_GROUPS_SQL, data_dir)
