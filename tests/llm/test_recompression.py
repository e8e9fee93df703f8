"""Tests for repeated word window removal against a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from decant.llm import recompression
from decant.llm.arrays import mix64, run_offsets
from decant.llm.recompression import (
    recompress,
    remove_repeated_windows,
    compute_window_anchors,
)
from tests.builders import CLUSTER_LIKE_CONF, session_settings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    generate_repetitive_corpus,
    texts_by_id,
    split_words,
)

symbol_lists = st.lists(st.integers(1, 3), max_size=40)


def hash_symbols(values) -> np.ndarray:
    return mix64(np.array(values, np.uint64))


def brute_force_remove_repeats(rows, window_size):
    seen = set()
    for doc_id, text in texts_by_id(rows).items():
        words = split_words(text)
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        covered = {
            start + i
            for start, window in enumerate(windows)
            if window in seen
            for i in range(window_size)
        }
        seen.update(windows)
        yield doc_id, len(words), len(covered), [
            word for pos, word in enumerate(words) if pos not in covered
        ]
    yield from (
        (None, len(split_words(text)), 0, split_words(text))
        for doc_id, text in rows
        if doc_id is None
    )


@pytest.mark.parametrize(
    ("window", "part_windows", "scale"), [(50, 100, CLUSTER_LIKE_CONF), (9, 8192, {})]
)
def test_window_removal_matches_brute_force(
    spark, monkeypatch, window, part_windows, scale
):
    monkeypatch.setattr(recompression, "_PART_WINDOWS", part_windows)
    rows = generate_repetitive_corpus()
    with session_settings(spark, scale):
        result_df = remove_repeated_windows(create_documents_df(spark, rows), window)
        actual = collect_rows(
            result_df.filter("symbol = 'other' AND row = 'other'").select(
                "doc_id", "n_words", "n_removed", "kept_text"
            )
        )
    assert_same_rows(
        [(*row[:3], split_words(row[3])) for row in actual],
        brute_force_remove_repeats(rows, window),
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\n\ny a  b c\tz \n"), (3, "x\na b c\n"), (4, "a b c")]
    result_df = remove_repeated_windows(
        create_documents_df(spark, rows), window=3
    ).selectExpr("doc_id", "kept_text", "removed.start")
    assert_same_rows(
        result_df,
        [(1, "a b c", []), (2, " x\n\ny z \n", [2]), (3, "x", [1]), (4, "", [0])],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(create_documents_df(spark, [])).isEmpty()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(symbol_lists, symbol_lists.filter(len), symbol_lists)
def test_window_anchor_is_independent_of_context(prefix, window, suffix):
    (expected_anchor,) = compute_window_anchors(hash_symbols(window), len(window))
    assert (
        compute_window_anchors(hash_symbols(prefix + window + suffix), len(window))[
            len(prefix)
        ]
        == expected_anchor
    )


def test_symbol_name_always_expands_to_same_words():
    words = np.random.default_rng(0).integers(1, 4, 3000)
    expansions = {}
    for symbols in recompress(hash_symbols(words), context=200):
        for name, start, end in zip(
            symbols.names, symbols.offsets, symbols.offsets[1:]
        ):
            assert (
                expansions.setdefault(name, words[start:end].tolist())
                == words[start:end].tolist()
            )
    assert len(symbols.names) < len(words) / 10


def test_anchors_are_long_and_sparse():
    anchors = compute_window_anchors(hash_symbols(range(1, 20_000)), 50)
    assert (
        np.median(anchors >> 56) >= 8 and len(run_offsets(anchors)) < len(anchors) / 10
    )
