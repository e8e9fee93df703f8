"""Tests for the array, word and task helpers shared by all operators."""

import itertools
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from decant.llm import tasks
from decant.llm.arrays import merge_spans, sliding_extreme
from decant.llm.documents import deduplicate_by_id
from decant.llm.tiles import iter_tile_pairs, tiled
from decant.llm.words import Words
from decant.storage.scratch import scratch_tables
from tests.builders import create_df, session_settings
from tests.compare import assert_same_rows, collect_rows

fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@fast_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [b"a", b"abcdefgh", b"\0", b" ", b"\n", b"\x0b", b"\xc2\xa0"]
            )
        ).map(b"".join)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(texts)
    expected = [word for text in texts for word in text.split()]
    assert [
        words.data[start:end] for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@fast_settings
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum_matches_brute_force(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_extreme(np.minimum, np.array(values), width).tolist() == expected


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_do_not_touch(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + lengths)
    covered = sorted(
        {pos for start, length in spans for pos in range(start, start + length)}
    )
    assert [
        pos
        for start, end in zip(merged_starts, merged_ends)
        for pos in range(start, end)
    ] == covered
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    def compute_group_sizes(batch, offsets):
        yield {"key": batch["key"].take(offsets[:-1]), "size": np.diff(offsets)}

    df = spark.range(100).selectExpr("bigint(sqrt(id)) AS key", "id")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        sizes_df = tasks.map_groups(
            df, ["key"], ["id"], compute_group_sizes, "key long, size long"
        )
        assert_same_rows(sizes_df, [(key, 2 * key + 1) for key in range(10)])


@pytest.mark.parametrize("sums_per_task", [2, 1024])
def test_sums_arrays_across_tasks_with_one_or_two_aggregation_levels(
    spark, monkeypatch, sums_per_task
):
    def count_lengths(sums, texts):
        np.add.at(sums, (list(map(len, texts)), -1), 1)

    monkeypatch.setattr(tasks, "_SUMS_PER_TASK", sums_per_task)
    df = (
        spark.range(0, 1000, numPartitions=5)
        .selectExpr("string(id) AS text")
        .select(tasks.text_bytes("text"))
    )
    sums = tasks.sum_over_texts(df, count_lengths, (4, 1500), np.int32)
    assert sums[:, -1].tolist() == [0, 10, 90, 900] and sums.sum() == 1000


def test_bounded_sample_is_independent_of_partitioning(spark):
    first_df, second_df = (
        tasks.bounded_sample(spark.range(0, 5000, numPartitions=n), "id", 50)
        for n in (1, 7)
    )
    assert first_df.count() == 50
    assert_same_rows(first_df, collect_rows(second_df))


def test_tiles_yield_each_unsettled_pair_exactly_once(spark):
    members = [(i % 3, i, i % 3 == 0 or i % 4 == 0) for i in range(60)]
    with scratch_tables(spark) as scratch:
        tiles_df = tiled(
            create_df(spark, "team long, id long, settled boolean", members),
            "team",
            "id",
            4,
            scratch,
        )
        tile, side, ids = np.array(
            sorted(collect_rows(tiles_df.select("tile", "side", "id")))
        ).T
    offsets = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1], True])
    actual = Counter(
        frozenset(pair)
        for a, b in iter_tile_pairs(offsets, side, 10)
        for pair in zip(ids[a], ids[b])
    )
    expected = [
        (a[1], b[1])
        for a, b in itertools.combinations(members, 2)
        if a[0] == b[0] and not (a[2] and b[2])
    ]
    assert actual == Counter(map(frozenset, expected))
    assert np.diff(offsets).max() < 20


def test_deduplicate_by_id_keeps_max_value_per_id(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, None),
        (2, None),
        (None, "c"),
        (None, "c"),
    ]
    deduplicated_df = deduplicate_by_id(
        create_df(spark, "id long, row string", rows), "id", "row"
    )
    assert_same_rows(deduplicated_df, [(1, "b"), (2, None), (None, "c"), (None, "c")])
