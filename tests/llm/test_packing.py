import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallybrook.llm import queries
from tallybrook.llm.corpus import read_corpus
from tallybrook.llm.packing import tokenize_into_pieces, pack_sequences
from tallybrook.llm.tokens import Encoder, read_tokenizer
from tests.comparing import assert_rows, collect_rows
from tests.llm.texts import documents, generate_text, with_conflicting_columns

SPACES = "  \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000"
FRAGMENTS = [
    *SPACES,
    "a",
    "The",
    "'s",
    "'",
    ".",
    ",",
    "12",
    "é",
    "日本",
    "😀",
    "\0",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    encoder = Encoder(read_tokenizer(name))
    tokenizer = Tokenizer.from_str(read_tokenizer(name))

    @given(TEXTS)
    @settings(max_examples=400, deadline=None, database=None)
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_token_ids_match()


def test_piece_lengths_follow_binary_decomposition(spark):
    pieces = tokenize_into_pieces(documents(spark, [" a" * 2499]), read_tokenizer())
    expected = [
        (0, 1024),
        (1024, 1024),
        (2048, 256),
        (2304, 128),
        (2432, 64),
        (2496, 4),
    ]
    assert_rows(pieces.select("start", "length"), expected)


def test_edge_case_rows_round_trip(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(1, 40)),
        (-3, " a" * 1023),
        (4, generate_text(2, 340_000)),
    ]
    duplicates = [(5, generate_text(3, 700))] * 2
    docs = with_conflicting_columns(
        documents(spark, rows + duplicates), "ids", "length", "start", "offset"
    )
    sequences = pack_sequences(docs, read_tokenizer()).orderBy("sequence_id").collect()

    lengths = [row.length for row in sequences]
    assert lengths == sorted(lengths) and set(lengths) <= {
        2**power for power in range(11)
    }
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(lengths) == sum(len(ids_of(text)) for _, text in rows + duplicates)
    for doc_id, text in rows + duplicates:
        pieces = sorted(
            {(row.start, row.ids) for row in sequences if row.doc_id == doc_id}
        )
        assert np.frombuffer(
            b"".join(ids for _, ids in pieces), "<u4"
        ).tolist() == ids_of(text)


def test_sequence_ids_are_independent_of_partitioning(spark):
    docs = documents(spark, [generate_text(seed, 10 * seed) for seed in range(30)])
    assert_rows(
        pack_sequences(docs.coalesce(1), read_tokenizer()),
        collect_rows(pack_sequences(docs, read_tokenizer())),
    )


def test_empty_table_and_invalid_length(spark):
    assert pack_sequences(documents(spark, []), read_tokenizer()).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(documents(spark, []), read_tokenizer(), 1000)


def test_query_covers_each_token_exactly_once(spark, data_dir, ids_of):
    pieces_by_doc = defaultdict(list)
    for piece in queries.packed_pieces(spark, data_dir).orderBy("start").collect():
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, text in collect_rows(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ):
        ids, end = np.array(ids_of(text), "<u4"), 0
        for piece in pieces_by_doc[doc_id]:
            assert (piece.start, piece.doc_tokens, piece.offset) == (end, len(ids), 0)
            end += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : end])
        assert end == len(ids)
