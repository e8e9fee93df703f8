"""Tests for MinHash near-duplicate detection against a brute-force reference."""

import itertools
import math
import random

import numpy as np
import pytest

from decant.llm import minhash
from decant.llm.minhash import drop_near_duplicates, find_near_duplicate_groups
from decant.llm.shingles import (
    required_matches,
    compute_shingle_sets,
    compute_signatures,
)
from decant.llm.tiles import tiled
from tests.builders import CLUSTER_LIKE_CONF, session_settings
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    lower_ascii,
    generate_words,
    generate_repetitive_corpus,
    texts_by_id,
    split_words,
)


def get_shingles(text):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_deduplicate(rows, threshold_pct):
    shingles = {
        doc_id: get_shingles(text) for doc_id, text in texts_by_id(rows).items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def generate_near_duplicate_corpus():
    """Extend the repetitive corpus with near-duplicate edge cases.

    Adds a large group near the threshold, a chain of successive edits, a pair with exactly 85% Jaccard
    similarity, and very short texts.
    """
    rng = random.Random(7)
    original, edited, boundary = (
        generate_words(rng, 150),
        generate_words(rng, 120),
        generate_words(rng, 24),
    )
    texts = [apply_random_edits(rng, original, rng.randrange(1, 6)) for _ in range(120)]
    texts += [edited := apply_random_edits(rng, edited, 1) for _ in range(40)]
    texts += [
        boundary,
        boundary[:21],
        boundary[4:],
        ["a", "B"],
        ["A\n", "b"],
        ["b", "a"],
        ["É"],
        ["é"],
    ]
    return generate_repetitive_corpus() + [
        (1000 + rng.randrange(10**9), " ".join(words)) for words in texts
    ]


@pytest.mark.parametrize(
    ("percent", "block_rows", "scale"), [(85, 8, CLUSTER_LIKE_CONF), (80, 256, {})]
)
def test_groups_match_brute_force(spark, percent, block_rows, scale):
    rows = generate_near_duplicate_corpus()
    with session_settings(spark, scale):
        groups_df = find_near_duplicate_groups(
            create_documents_df(spark, rows), percent / 100, block_rows=block_rows
        )
    assert_same_rows(groups_df, brute_force_deduplicate(rows, percent))


def generate_templated_corpus():
    """Generate templated pages with variable- and fixed-length bodies, plus two related near-duplicate groups."""
    rng = random.Random(11)
    variable_template, fixed_template, shared_prefix = (
        [f"{name}{pos}" for pos in range(174)] for name in "xyz"
    )
    texts = [variable_template] + [
        variable_template + generate_words(rng, length)
        for length in range(1, 61)
        for _ in range(3)
    ]
    texts += [fixed_template + generate_words(rng, 20) for _ in range(150)]
    texts += [texts[-1] + ["twin"], texts[120] + ["twin"]]
    for suffix in (generate_words(rng, 26), generate_words(rng, 26)):
        texts += [shared_prefix + suffix + generate_words(rng, 1) for _ in range(70)]
    return list(zip(rng.sample(range(10**6), len(texts)), map(" ".join, texts)))


def test_prunes_most_templated_pages_before_tiling_without_losing_links(
    spark, monkeypatch
):
    rows = generate_templated_corpus()
    unsettled_counts = []

    def tiled_spy(members_df, *args):
        unsettled_counts.append(
            members_df.filter("NOT settled").select("doc_id").distinct().count()
        )
        return tiled(members_df, *args)

    monkeypatch.setattr(minhash, "tiled", tiled_spy)
    assert_same_rows(
        find_near_duplicate_groups(
            create_documents_df(spark, rows), 0.85, block_rows=8
        ),
        brute_force_deduplicate(rows, 85),
    )
    assert unsettled_counts[0] < len(rows) / 10


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    docs_df = create_documents_df(
        spark, [(2, "a b"), (1, "A b"), (1, "A b"), (None, "a b"), (3, None), (4, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df.selectExpr("*", "5 AS dropped_id"))
    assert deduplicated_df.columns == [*docs_df.columns, "dropped_id"]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "A b"), (None, "a b"), (3, None), (4, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_signature_values_collide_independently_at_jaccard_rate():
    word_lists = [[f"{pair}-{pos}" for pos in range(104)] for pair in range(3000)]
    texts = [
        " ".join(part).encode() for words in word_lists for part in (words, words[:84])
    ]
    signatures = compute_signatures(*compute_shingle_sets(texts, 5), 96)
    collisions = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(96 * 0.8, abs=0.3)
    assert collisions.std() == pytest.approx(math.sqrt(96 * 0.8 * 0.2), rel=0.1)
    assert np.min(collisions) >= required_matches(96, 0.8, 1e-6) > 48
