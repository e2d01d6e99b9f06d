import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortlens.llm import tokenizing
from cohortlens.llm.packing import (
    BestFitPacker,
    Piece,
    pack_documents,
    explode_sequence_pieces,
)
from cohortlens.llm.queries import get_tokenizer_path
from cohortlens.llm.tokenizing import TextEncoder
from tests.llm.corpus import make_documents, generate_prose, with_extra_columns

EDGE_CASE_STRINGS = [
    *"aAzZ'st.,!  \n\t\x0b\x1c1éÉßİΣ中😀",
    "\N{NO-BREAK SPACE}",
    "\N{COMBINING ACUTE ACCENT}",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = os.path.join(os.path.dirname(get_tokenizer_path()), request.param)
    encoder = TextEncoder(path)
    assert encoder.by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join)
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist()
        for ids in encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    ] == expected


def test_token_ids_match_reference_for_uppercase_with_combining_marks(encoders):
    encoder, tokenizer = encoders
    texts = [
        f"a {letter}{chr(mark)}b"
        for letter in "EHIJTWY"
        for mark in range(0x300, 0x370)
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_token_ids_match_reference_when_word_cache_overflows(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_WORDS", 20)
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", 300)
    (encoder, tokenizer), texts = encoders, [
        generate_prose(random.Random(seed), 30) for seed in range(20)
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
        tokenizer.encode(t).ids for t in texts
    ]


def make_piece(doc_id: int, length: int) -> Piece:
    return Piece(doc_id, length, 0, np.arange(length))


def test_packer_uses_best_fit_and_evicts_fullest_window_when_none_fits():
    packer = BestFitPacker(capacity=100, limit=2, max_padding=10)
    assert [
        list(packer.add(make_piece(doc_id, length)))
        for doc_id, length in enumerate([60, 70, 25])
    ] == [[], [], []]
    (evicted_window,) = packer.add(make_piece(3, 50))
    assert ([piece.doc_id for piece in evicted_window.pieces], evicted_window.room) == (
        [1, 2],
        5,
    )
    (filled_window,) = packer.add(make_piece(4, 55))
    assert [(piece.doc_id, len(piece.ids)) for piece in filled_window.pieces] == [
        (0, 60),
        (4, 40),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 90)), st.integers(1, 5), st.integers(0, 32))
def test_packer_bounds_open_windows_and_padding_and_packs_each_token_once(
    lengths, max_open_windows, max_padding
):
    packer, windows = BestFitPacker(32, max_open_windows, max_padding), []
    for doc_id, length in enumerate(lengths):
        windows += packer.add(make_piece(doc_id, length))
        assert len(packer.open) <= max_open_windows
    windows += packer.drain()
    assert all(
        sum(len(piece.ids) for piece in window.pieces) == 32 - window.room > 0
        for window in windows
    )
    assert sum(window.room > max_padding for window in windows) <= 1
    pieces = [piece for window in windows for piece in window.pieces]
    assert all(piece.start == piece.ids[0] for piece in pieces)
    packed_tokens = sorted(
        (piece.doc_id, position) for piece in pieces for position in piece.ids
    )
    assert packed_tokens == [
        (doc_id, position)
        for doc_id, length in enumerate(lengths)
        for position in range(length)
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = [
        None,
        "",
        " \n",
        generate_prose(rng, 30_000),
        *(generate_prose(rng, rng.randint(1, 150)) for _ in range(300)),
    ]
    docs = with_extra_columns(
        make_documents(spark, texts), "pieces", "closed", "sequence_id"
    ).repartition(20)
    sequences = pack_documents(
        docs,
        get_tokenizer_path(),
        end_id=1,
        capacity=256,
        open_windows=4,
        max_padding=4,
        pad_id=7,
    )
    rows = sequences.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert sum(256 - row.n_tokens > 4 for row in rows) <= 2
    for row in rows:
        end_offsets = np.cumsum([piece.length for piece in row.pieces])
        assert [piece.offset for piece in row.pieces] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] == row.n_tokens
        assert set(np.frombuffer(row.token_ids, "<u4")[row.n_tokens :]) <= {7}

    restored = defaultdict(list)
    for piece in explode_sequence_pieces(sequences).orderBy("start").collect():
        assert piece.start == len(restored[piece.doc_id, piece.doc_tokens])
        restored[piece.doc_id, piece.doc_tokens] += np.frombuffer(
            piece.token_ids, "<u4"
        ).tolist()
    expected = [[*tokenizer.encode(text or "").ids, 1] for text in texts]
    assert restored == {(doc_id, len(ids)): ids for doc_id, ids in enumerate(expected)}


@pytest.mark.parametrize(
    ("ids", "padded_length"), [([None, 5, 5], 16), ([None, 5, 5, 6], 4)]
)
def test_packs_null_and_duplicate_ids_and_skips_padding_for_power_of_two_length(
    spark, ids, padded_length
):
    (sequence,) = pack_documents(
        make_documents(spark, [""] * len(ids), ids),
        get_tokenizer_path(),
        1,
        capacity=16,
    ).collect()
    assert Counter(piece.doc_id for piece in sequence.pieces) == Counter(ids)
    assert len(sequence.token_ids) == 4 * padded_length


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(make_documents(spark, []), get_tokenizer_path(), 1).collect()
        == []
    )
