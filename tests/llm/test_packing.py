import json
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm.packing import PackingSettings, explode_pieces, pack_documents
from shelfcast.llm.tokenizing import TOKEN_DTYPE, Encoder, read_tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1f",
    "a",
    "the",
    "'s",
    "é",
    "茶",
    "12",
    "?!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(read_tokenizer())


def encoded(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    assert encoded(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encodes_full_text_when_tokenizer_has_normalizer(tokenizer):
    lowercase_encoder = Encoder(
        json.dumps(json.loads(read_tokenizer()) | {"normalizer": {"type": "Lowercase"}})
    )
    assert encoded(lowercase_encoder, ["İ Am", ""]) == [
        tokenizer.encode("İ Am".lower()).ids,
        [],
    ]


@pytest.mark.parametrize(("open_windows", "max_padding"), [(1, 0), (4, 2), (4, 64)])
def test_every_token_is_packed_exactly_once(
    spark, tokenizer, open_windows, max_padding
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 3000),
        " a" * 63,
        *(generate_text(seed, seed % 23) for seed in range(300)),
    ]
    sequences = pack_documents(
        documents(spark, texts),
        PackingSettings(64, open_windows, max_padding, pad_id=9),
    )
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]

    rows = sequences.collect()
    tokens_by_doc = defaultdict(list)
    for row in rows:
        tokens = np.frombuffer(row.tokens, TOKEN_DTYPE).tolist()
        offset = 0
        for piece in row.pieces:
            assert (piece.offset, piece.doc_tokens) == (
                offset,
                len(expected[piece.doc_id]),
            ) and piece.length > 0
            tokens_by_doc[piece.doc_id] += enumerate(
                tokens[offset : offset + piece.length], piece.start
            )
            offset += piece.length
            assert (
                max_padding < 64
                or piece.doc_tokens > 64
                or piece.length == piece.doc_tokens
            )
        assert offset == row.n_tokens and tokens[offset:] == [9] * (64 - offset)
    assert [sorted(tokens_by_doc[doc_id]) for doc_id in range(len(texts))] == [
        list(enumerate(ids)) for ids in expected
    ]
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert sum(row.n_tokens < 64 - max_padding for row in rows) <= 1

    for piece in explode_pieces(sequences).collect():
        ids = expected[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, TOKEN_DTYPE))


def test_packs_by_best_fit_and_evicts_fullest_window(spark):
    df = documents(
        spark, [" a" * (num_tokens - 1) for num_tokens in (5, 7, 3, 6, 4)]
    ).coalesce(1)
    sequences = pack_documents(
        df, PackingSettings(10, open_windows=2, max_padding=10)
    ).orderBy("sequence_id")
    assert [[piece.doc_id for piece in row.pieces] for row in sequences.collect()] == [
        [1, 2],
        [3, 4],
        [0],
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pieces = explode_pieces(
        pack_documents(documents(spark, ["a", "a", "b"], [1, 1, None]))
    ).collect()
    assert sorted(map(str, (piece.doc_id for piece in pieces))) == ["1", "1", "None"]
    assert pack_documents(documents(spark, [])).isEmpty()
