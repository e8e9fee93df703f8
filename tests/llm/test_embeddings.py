"""Tests for near-duplicate vector detection against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from decant.llm import descent
from decant.llm.descent import NNDescentSettings
from decant.llm.embeddings import _count_saturated_links, find_near_duplicate_vectors
from decant.llm.tiles import tiled
from decant.storage.scratch import scratch_tables
from tests.builders import CLUSTER_LIKE_CONF, create_df, session_settings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>, label int"
EMBEDDING_DIM = 24


def brute_force_deduplicate(rows, threshold=0.98):
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors.astype(np.float32).astype(np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    components = ids
    while (
        (min_ids := np.where(adjacency, components, ids.max()).min(axis=1))
        != components
    ).any():
        components = min_ids
    return list(
        zip(
            ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
            components.tolist(),
            (ids == components).tolist(),
        )
    )


def generate_clustered_vectors():
    """Generate singletons, pairs around the threshold, a chain, duplicates, and two large clusters (tight and loose)."""
    rng = np.random.default_rng(3)

    def sample_cluster(count, noise):
        return list(
            rng.normal(size=EMBEDDING_DIM)
            + noise * rng.normal(size=(count, EMBEDDING_DIM))
        )

    vectors = (
        list(rng.normal(size=(600, EMBEDDING_DIM)))
        + sample_cluster(120, 0.02)
        + sample_cluster(90, 0.14)
        + sample_cluster(12, 0.05)
    )
    vectors += [vector for _ in range(60) for vector in sample_cluster(2, 0.14)]
    vectors += [
        np.r_[math.cos(0.15 * step), math.sin(0.15 * step), np.zeros(EMBEDDING_DIM - 2)]
        for step in range(15)
    ]
    vectors += (
        [vectors[0]] * 300 + [vectors[600]] * 3 + [vectors[725]] * 2 + [vectors[1] * 8]
    )
    labelled = [(vector.tolist(), 0) for vector in vectors] + [
        (vector.tolist(), 1) for vector in vectors[595:640]
    ]
    return [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(labelled)), labelled)
    ]


def test_links_and_components_match_brute_force(spark):
    rows = generate_clustered_vectors()
    embeddings_df = with_conflicting_columns(create_df(spark, SCHEMA, rows))
    result = find_near_duplicate_vectors(
        embeddings_df,
        NNDescentSettings(neighbours=2, max_neighbours=16, block_rows=128),
    )
    assert_same_rows(result.groups, brute_force_deduplicate(rows))
    assert result.recall >= 0.99 and result.iterations > 1


def test_boundary_links_of_cluster_spanning_many_blocks_match_brute_force(
    spark, either_scale
):
    rng = np.random.default_rng(7)

    def sample_cluster(axis, angle, count, noise):
        centre = (
            math.cos(angle) * np.eye(EMBEDDING_DIM)[0]
            + math.sin(angle) * np.eye(EMBEDDING_DIM)[axis]
        )
        return list(centre + noise * rng.normal(size=(count, EMBEDDING_DIM)))

    # Two dense clusters and some outliers lie just beyond the threshold (0.2 radians) from the main cluster, so few links reach them.
    vectors = (
        sample_cluster(1, 0, 4000, 0.004)
        + sample_cluster(1, 0.219, 150, 0.004)
        + sample_cluster(2, 0.219, 150, 0.004)
    )
    vectors += [
        sample_cluster(axis, angle, 1, 0)[0]
        for axis in range(3, EMBEDDING_DIM)
        for angle in (0.211, -0.205)
    ]
    vectors += sample_cluster(2, -0.21, 3, 0.002)
    vectors += [vectors[0]] * 2 + [vectors[-1]] * 2
    adjacent_clusters = sample_cluster(1, 0, 300, 0.004) + sample_cluster(
        1, 0.218, 300, 0.004
    )
    labelled = [(vector.tolist(), 0) for vector in vectors] + [
        (vector.tolist(), 1) for vector in adjacent_clusters
    ]
    rows = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(labelled)), labelled)
    ]
    result = find_near_duplicate_vectors(
        create_df(spark, SCHEMA, rows), NNDescentSettings(block_rows=64)
    )
    assert_same_rows(result.groups, brute_force_deduplicate(rows))


def test_cluster_without_central_vector_needs_no_tiles(spark, monkeypatch):
    offsets = np.random.default_rng(5).normal(size=(200, EMBEDDING_DIM - 1))
    offsets *= 0.09 / np.linalg.norm(offsets, axis=1, keepdims=True)
    rows = [
        (vec_id, [1.0, *offset], 0) for vec_id, offset in enumerate(offsets.tolist())
    ]
    tile_row_counts = []

    def tiled_spy(*args):
        tiles_df = tiled(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr("decant.llm.embeddings.tiled", tiled_spy)
    assert_same_rows(
        find_near_duplicate_vectors(create_df(spark, SCHEMA, rows)).groups,
        brute_force_deduplicate(rows),
    )
    assert tile_row_counts == [0]


def test_link_counting_for_large_cluster_is_distributed_across_tasks(spark):
    cluster_df = spark.range(4000, numPartitions=8).selectExpr(
        "id",
        "0L AS space",
        "0L AS component",
        "1L AS copies",
        "array(1D, id / 1e6) AS vector",
    )
    with session_settings(spark, CLUSTER_LIKE_CONF), scratch_tables(spark) as scratch:
        link_counts = (
            _count_saturated_links(cluster_df, NNDescentSettings(), scratch)
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert sorted(link_counts["id"]) == list(range(4000)) and set(
        link_counts["links"]
    ) == {3999}
    assert link_counts["task"].value_counts().max() < 1600


def test_invalid_rows_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    invalid_rows = [
        (10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)
    ] + [(8, [1.0, 1.0], None), (9, [1.0, 1.0], None)]
    linked_rows = [
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (1, [-1.0, 1.0], 0),
        (2, [3e38, 3e38], 0),
        (3, [1e-44, 1e-44], 0),
    ]
    other_rows = [(4, [1.0, 1.0, 0.0], 0), (None, [1.0, 1.0], 0)]
    groups_df = find_near_duplicate_vectors(
        create_df(spark, SCHEMA, invalid_rows + linked_rows + other_rows)
    ).groups
    singletons = [(row[0], 0, row[0], True) for row in [*invalid_rows, other_rows[0]]]
    assert_same_rows(
        groups_df, [*singletons, (1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    )


def test_empty_input_returns_no_groups(spark):
    groups_df = find_near_duplicate_vectors(create_df(spark, SCHEMA, [])).groups
    assert groups_df.dtypes == [
        ("vec_id", "bigint"),
        ("n_links", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert groups_df.isEmpty()


def test_local_join_compares_neighbours_of_new_neighbours(spark):
    points_df = create_df(
        spark, "id long, vector array<double>", [(n, [1.0, n / 100]) for n in range(6)]
    )
    edges = [
        (0, 1, 0.9, True, False),
        (1, 2, 0.9, False, False),
        (3, 4, 0.9, False, False),
        (4, 5, 0.9, False, False),
    ]
    neighbours_df = create_df(
        spark, "a long, b long, cosine double, is_new boolean, saturated boolean", edges
    )
    candidates_df = descent._local_join_candidates(
        points_df, neighbours_df, NNDescentSettings()
    ).where("cosine IS NOT NULL")
    assert sorted(collect_rows(candidates_df.select("a", "b"))) == [(0, 2), (2, 0)]


def test_warns_of_low_recall_when_search_stops_early(spark):
    embeddings_df = create_df(spark, SCHEMA, generate_clustered_vectors())
    with pytest.warns(UserWarning, match="recall of only"):
        assert (
            find_near_duplicate_vectors(
                embeddings_df,
                NNDescentSettings(orders=1, block_rows=2, max_iterations=1),
            ).recall
            < 0.5
        )
