import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybrook.llm import queries
from tallybrook.llm.batches import SLICE_BYTES
from tallybrook.llm.corpus import read_corpus
from tallybrook.llm.prefix_free import parse, sort_windows
from tallybrook.llm.repeats import find_repeats, remove_repeats
from tests.comparing import assert_rows, collect_rows
from tests.llm.texts import (
    documents,
    generate_text,
    replace_words,
    with_conflicting_columns,
)

FRAGMENTS = [generate_text(seed, seed % 5 + 1).encode() for seed in range(12)] + [
    b"\0" * 9,
    b"ab" * 10,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map(b"".join), min_size=1
)


def sliding_windows(text, length):
    return [text[start : start + length] for start in range(len(text) - length + 1)]


def brute_force_spans(texts, length):
    """Yield the byte spans covered by repeated windows in each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(window) for text in encoded for window in sliding_windows(text, length)
    )
    for text in encoded:
        repeat_mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, length)):
            if counts[hash(window)] > 1:
                repeat_mask[start : start + length] = b"x" * length
        yield [match.span() for match in re.finditer(b"x+", repeat_mask)]


def assert_spans_are_exact(spark, texts, length, **options):
    spans_df = find_repeats(documents(spark, texts), length, **options).select(
        "doc.doc_id", "spans"
    )
    spans = [
        [(s["start"], s["end"]) for s in spans]
        for _, spans in sorted(collect_rows(spans_df))
    ]
    assert spans == list(brute_force_spans(texts, length))


@given(TEXTS, st.sampled_from([16, 25, 60]))
@settings(max_examples=150, deadline=None, database=None)
def test_prefix_free_parse_covers_and_sorts_all_windows(texts, length):
    runs = parse(pa.array(texts, pa.binary()), length)
    contexts = [
        texts[text_index][start : start + n + length - 1]
        for text_index, start, n in zip(runs.text, runs.start, runs.n_windows)
    ]
    windows = [
        window for context in contexts for window in sliding_windows(context, length)
    ]
    expected = sorted(
        window for text in texts for window in sliding_windows(text, length)
    )
    assert sorted(windows) == expected
    window_core_pairs = set(zip(windows, runs.core.repeat(runs.n_windows)))
    assert len(window_core_pairs) == len(set(windows))
    if windows:
        heads = pa.array([context[:n] for context, n in zip(contexts, runs.head_bytes)])
        tails = pa.array([context[n:] for context, n in zip(contexts, runs.head_bytes)])
        order, equals_previous = sort_windows(heads, tails, runs.n_windows, length)
        assert [windows[index] for index in order] == expected
        assert list(equals_previous) == [
            a == b for a, b in zip(expected, [None, *expected])
        ]


@pytest.mark.parametrize("length, block_runs", [(200, 1024), (200, 4), (40, 16)])
def test_finds_repeats_in_shared_passages_and_near_duplicates(
    spark, length, block_runs
):
    passage = generate_text(1, 70)
    original = generate_text(2, 300)
    texts = [
        f"{generate_text(f'a{seed}', seed)}{passage[seed % 11 * 9 :][: 190 + 5 * seed]}{generate_text(-seed, 30)}"
        for seed in range(45)
    ]
    texts += [replace_words(original, seed, seed) for seed in range(12)] + [
        generate_text(3, 80)
    ] * 30
    assert_spans_are_exact(spark, texts, length, block_runs=block_runs)


def test_find_repeats_edge_cases(spark):
    ascii_text = generate_text(4, 400).encode("ascii", "ignore").decode()
    exact, short, split, adjacent = (
        ascii_text[i : i + 400] for i in range(0, 1600, 400)
    )
    texts = [None, "", "tiny", "tiny", f"<{exact[:200]}>", f"[{exact[:200]}]"]
    texts += [
        f"<{short[:199]}>",
        f"[{short[:199]}]",
        split[:300],
        split[:150],
        split[150:300],
    ]
    texts += [
        adjacent,
        adjacent[:200],
        adjacent[200:],
        f"{generate_text(5, 50)}|{generate_text(5, 50)}",
    ]
    texts += ["a" * 200, "b" * 201, "\0" * 5000, "xyz" * 700, "日本語" * 100]
    assert_spans_are_exact(spark, texts, 200)


def test_finds_repeats_across_slice_boundaries(spark):
    long_text = generate_text(6, 340_000)
    boundary_text = long_text.encode()[SLICE_BYTES - 110 : SLICE_BYTES + 110].decode(
        errors="ignore"
    )
    texts = [
        long_text + long_text[1000:1300],
        long_text[-700_000:-690_000],
        boundary_text,
    ]
    assert_spans_are_exact(spark, texts, 200)


def test_remove_repeats_preserves_schema_and_character_boundaries(spark):
    passage = generate_text(7, 60)
    duplicate = generate_text(8, 60)
    unique = generate_text(9, 60)
    rows = [(1, f"one {passage}é!"), (1, f"two_{passage}è?"), (None, f"{passage} end")]
    rows += [(2, duplicate), (2, duplicate), (3, unique), (4, None), (None, "")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "spans", "doc", "row_id", "remainder"
    )
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(1, "one !"), (1, "two_?"), (None, " end"), *rows[5:]]
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *collect_rows(read_corpus(spark, data_dir).select("doc_id", "text"))
    )
    expected = []
    for doc_id, text, spans in zip(ids, texts, brute_force_spans(texts, 200)):
        original = deduplicated = (text or "").encode()
        for start, end in reversed(spans):
            deduplicated = deduplicated[:start] + deduplicated[end:]
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (
                doc_id,
                len(original),
                len(original) - len(deduplicated),
                len(spans),
                digest,
            )
        )
    assert_rows(queries.repeated_passages(spark, data_dir), expected)
