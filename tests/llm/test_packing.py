"""Tests for sequence packing: lossless token ID round trips, low padding and balanced costs."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from decant.llm import tokens
from decant.llm.packing import assemble_sequences, assign_to_sequences, pack_documents
from decant.llm.tokens import tokenizer_path
from tests.compare import collect_rows
from tests.llm.corpora import create_documents_df, generate_words

WORD_TOKENIZER = "word_bpe_49k.json"


def brute_force_balanced_packing(lengths, capacity, weight):
    """Apply the packing rule of `assign_to_sequences` by scanning every sequence for each document."""
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    remaining = list(lengths)

    def free_space(pieces):
        return capacity - sum(pieces)

    def cost(pieces):
        return sum(piece + weight * piece**2 for piece in pieces)

    while remaining and (length := max(remaining)):
        candidates = [pieces for pieces in sequences if free_space(pieces) >= length]
        target = (
            min(candidates, key=cost)
            if candidates
            else min(sequences, key=lambda pieces: (-free_space(pieces), cost(pieces)))
        )
        remaining[remaining.index(length)] -= min(length, free_space(target))
        target.append(min(length, free_space(target)))
    return sequences


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 15), max_size=40))
def test_assigns_each_document_to_lowest_cost_sequence_with_capacity(lengths):
    sequences = defaultdict(list)
    for piece in sorted(assign_to_sequences(lengths, 16, 0.25)):
        assert piece.offset == sum(sequences[piece.sequence])
        sequences[piece.sequence].append(piece.length)
    assert list(sequences.values()) == brute_force_balanced_packing(lengths, 16, 0.25)


def test_has_lower_cost_variance_and_fewer_splits_than_sequential_packing():
    lengths = np.random.default_rng(0).integers(1, 900, 3000)
    pieces = np.array(list(assign_to_sequences(lengths.tolist(), 2048, 1 / 512)))
    boundaries = np.union1d(
        np.r_[0, lengths.cumsum()], np.arange(0, lengths.sum(), 2048)
    )
    sequential_costs = np.bincount(boundaries[:-1] // 2048, np.diff(boundaries) ** 2)[
        :-1
    ]
    assert (
        np.bincount(pieces[:, 0], pieces[:, 4] ** 2).std() < sequential_costs.std() / 3
    )
    assert len(pieces) < len(boundaries)


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_round_trip_through_packed_sequences(spark, name, by_word):
    rng = random.Random(5)
    rows = [(n, " ".join(generate_words(rng, rng.randrange(60)))) for n in range(150)]
    rows += [
        (150, " ".join(generate_words(rng, 40_000))),
        (151, None),
        (152, ""),
        (None, "no id"),
        rows[9],
        (9, "same id"),
    ]
    docs_df = create_documents_df(spark, rows)
    path = tokenizer_path(name)
    pieces_df = pack_documents(
        docs_df, path, end_id=1, capacity=128, pool_sequences=20, by_word=by_word
    ).cache()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    assert all(
        len(row.ids) == 4 * row.n_tokens <= 4 * 128 and row.offsets[0] == 0
        for row in sequences.values()
    )
    assert sum(128 - row.n_tokens for row in sequences.values()) < 4 * 128

    actual = []
    for piece in pieces_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        actual += [
            (str(piece.doc_id), piece.doc_tokens, *entry)
            for entry in enumerate(ids.tolist(), piece.start)
        ]
    pieces_df.unpersist()
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoded = [
        (str(doc_id), [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert sorted(actual) == sorted(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        collect_rows(
            pack_documents(
                create_documents_df(spark, []), tokenizer_path(WORD_TOKENIZER), end_id=1
            )
        )
        == []
    )


def test_word_encoder_matches_full_text_encoder_with_small_cache(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", 16)
    monkeypatch.setattr(tokens, "_POOL_IDS", 300)
    tokenizer_json = Path(tokenizer_path(WORD_TOKENIZER)).read_text("utf-8")
    text_encoder = tokens.Encoder(tokenizer_json)
    word_encoder = tokens.WordEncoder(tokenizer_json)
    fragments = [
        "it",
        "'s",
        "ΟΔΟΣ",
        "İ",
        "e",
        "\u0301",
        "42",
        "?!",
        "🍵",
        "茶",
        "\0",
        "<|endoftext|>",
        *" \n\t\x0b\x1c\x85\u00a0\u2028  ",
    ]
    rng = random.Random(6)
    for _ in range(200):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))).encode()
            for _ in range(3)
        ]
        assert [part.tolist() for part in word_encoder.encode(texts)] == [
            part.tolist() for part in text_encoder.encode(texts)
        ]
