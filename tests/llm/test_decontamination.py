"""Tests for benchmark decontamination against a dynamic-programming edit distance, using synthetic items."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from decant.llm.decontamination import (
    find_best_match_end,
    decontaminate,
    find_contamination,
)
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.corpora import create_documents_df, with_conflicting_columns

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "Which river flows through the old town of Großstadt, and where does it end?"


def reference_edit_distance(pattern, passage):
    column = list(range(len(pattern) + 1))
    candidates = [(len(pattern), 0)]
    for end, word in enumerate(passage, 1):
        prev_column, column = column, [0]
        for i, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_word != word),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        candidates.append((column[-1], end))
    return min(candidates)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, passage):
    assert find_best_match_end(pattern, passage) == reference_edit_distance(
        pattern, passage
    )


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_find_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(8)
    items = [
        rng.choices("abcd", k=size)
        for size in (1, 4, 5, 9, 10, 11, 14, 15, 20, 25, 40, 70, 130)
    ]
    texts = [rng.choices("abcde", k=rng.randrange(60)) for _ in range(60)]
    for text in texts[:45]:
        edits = [[], ["x"], ["x", "y"]]
        edited_item = [
            part
            for word in rng.choice(items)
            for part in rng.choice([[word]] * 17 + edits)
        ]
        text.insert(rng.choice([0, len(text) // 2, len(text)]), " ".join(edited_item))
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    benchmark_df = create_df(
        spark,
        ITEMS_SCHEMA,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )
    result_df = find_contamination(
        create_documents_df(spark, rows), benchmark_df, block_bytes=block_bytes
    )
    best_matches = [
        (doc_id, n, *reference_edit_distance(item, text.split()))
        for doc_id, text in rows
        for n, item in enumerate(items)
    ]
    assert_same_rows(
        result_df.selectExpr("doc_id", "inline(matches)").drop("start"),
        [match for match in best_matches if match[2] <= len(items[match[1]]) // 5],
    )


def test_ignores_case_and_punctuation_and_keeps_edge_case_rows(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, "这条河流经哪座古城"),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    benchmark_df = with_conflicting_columns(create_df(spark, ITEMS_SCHEMA, items))
    contaminated_rows = [
        (1, f"Q:\n“{QUESTION.upper().replace(' ', ' — ')}”"),
        *[(None, "filler " * 200_000 + QUESTION.replace("old", "new"))] * 2,
        (2, "问：这条河流经哪座古城呢"),
    ]
    clean_rows = [(3, None), (4, ""), (5, "?!"), (6, QUESTION[:37]), (7, QUESTION[37:])]
    docs_df = create_documents_df(spark, contaminated_rows + clean_rows, partitions=1)
    matches_df = (
        find_contamination(docs_df, benchmark_df)
        .filter("contaminated")
        .selectExpr("doc_id", "inline(matches)")
    )
    assert_same_rows(
        matches_df,
        [(1, 1, 0, 1, 15), *[(None, 1, 1, 200_000, 200_014)] * 2, (2, None, 0, 1, 10)],
    )
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.schema == docs_df.schema
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(
            create_documents_df(spark, [(1, QUESTION)]),
            create_df(spark, ITEMS_SCHEMA, []),
        ).count()
        == 1
    )
    assert find_contamination(
        create_documents_df(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, QUESTION)])
    ).isEmpty()
