"""Tests for maximal repeat detection and repeated byte removal against brute-force references."""

import itertools
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from decant.llm.repeats import find_maximal_repeats, remove_repeated_bytes
from decant.llm.suffix_array import find_repeats
from tests.builders import CLUSTER_LIKE_CONF, session_settings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    generate_repetitive_corpus,
    texts_by_id,
)


def brute_force_remove_repeats(rows, min_length):
    seen = set()
    null_id_rows = [(None, text or "") for doc_id, text in rows if doc_id is None]
    for doc_id, text in [*texts_by_id(rows).items(), *null_id_rows]:
        data = text.encode()
        covered = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1) if doc_id is not None else ():
            if data[start : start + min_length] in seen:
                covered[start : start + min_length] = True
            seen.add(data[start : start + min_length])
        n_spans = sum(
            is_covered for is_covered, _ in itertools.groupby(covered.tolist())
        )
        yield doc_id, len(data), int(covered.sum()), n_spans, np.frombuffer(
            data, np.uint8
        )[~covered].tobytes()


@pytest.mark.parametrize(
    ("size", "bucket_pieces", "scale"),
    [(100, 1024, {}), (100, 2, CLUSTER_LIKE_CONF), (17, 6, {})],
)
def test_byte_removal_matches_brute_force(spark, size, bucket_pieces, scale):
    rows = generate_repetitive_corpus()
    with session_settings(spark, scale):
        result_df = remove_repeated_bytes(
            create_documents_df(spark, rows), size, bucket_pieces
        ).filter("anchor = 'other'")
        assert_same_rows(
            result_df.selectExpr(
                "doc_id", "n_bytes", "n_removed", "size(removed)", "kept_bytes"
            ),
            brute_force_remove_repeats(rows, size),
        )


def test_groups_include_all_repeats_and_occurrences(spark):
    texts = {
        doc_id: text
        for doc_id, text in texts_by_id(generate_repetitive_corpus()).items()
        if len(text) < 1500
    }
    bytes_by_id = {doc_id: text.encode() for doc_id, text in texts.items()}
    window_positions = defaultdict(list)
    for doc_id, text in bytes_by_id.items():
        for start in range(len(text) - 99):
            window_positions[text[start : start + 100]].append((doc_id, start))

    groups = defaultdict(list)
    for repeat_id, length, *pos in collect_rows(
        find_maximal_repeats(
            create_documents_df(spark, list(texts.items())), bucket_pieces=3
        )
    ):
        groups[repeat_id, length].append(tuple(pos))
    covered = set()
    for (_, length), occurrences in groups.items():
        (repeat,) = {
            bytes_by_id[doc_id][start : start + length] for doc_id, start in occurrences
        }
        assert sorted(occurrences) == [
            pos
            for pos in window_positions[repeat[:100]]
            if bytes_by_id[pos[0]].startswith(repeat, pos[1])
        ]
        covered.update(repeat[start : start + 100] for start in range(length - 99))
    assert covered == {
        window for window, positions in window_positions.items() if len(positions) > 1
    }
    assert max(length for _, length in groups) > 120


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).isEmpty()


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0a\xff"), min_size=2, max_size=12).map(bytes),
        min_size=2,
        max_size=5,
    )
)
def test_find_repeats_returns_exactly_the_maximal_repeats(strings):
    substring_positions = defaultdict(set)
    for i, string in enumerate(strings):
        for start, end in itertools.combinations(range(len(string) + 1), 2):
            substring_positions[string[start:end]].add((i, start))

    def is_diverse(occurrences, offset):
        adjacent_bytes = {
            strings[n][pos + offset] if 0 <= pos + offset < len(strings[n]) else (n,)
            for n, pos in occurrences
        }
        return len(adjacent_bytes) > 1

    expected = [
        (len(s), sorted(positions))
        for s, positions in substring_positions.items()
        if len(s) > 1 and is_diverse(positions, -1) and is_diverse(positions, len(s))
    ]
    actual = defaultdict(list)
    for repeat_id, length, *position in np.column_stack(
        find_repeats(strings, np.array([0, len(strings)]), np.zeros(0), 2)
    ).tolist():
        actual[repeat_id, length].append(tuple(position))
    assert sorted(
        (length, sorted(positions)) for (_, length), positions in actual.items()
    ) == sorted(expected)
