"""Near-duplicate detection for embeddings: connected components and link counts of a thresholded neighbour graph."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from decant.llm.arrays import run_offsets
from decant.llm.descent import NNDescentSettings, build_neighbour_graph, to_unit_vectors
from decant.llm.documents import deduplicate_by_id
from decant.llm.surroundings import count_external_links, compute_tile_adjacency
from decant.llm.tasks import Columns, map_batches, map_groups
from decant.llm.tiles import tiled
from decant.operators.components import connected_components_by_min_node
from decant.operators.lookup import Lookup
from decant.storage.scratch import ScratchSpace, scratch_tables

_IS_COMPARABLE = """
    label IS NOT NULL AND size(array_compact(vector)) = size(vector)
    AND array_min(vector) > double('-inf') AND array_max(vector) < double('inf')
    AND (array_min(vector) != 0 OR array_max(vector) != 0)
"""


class VectorGroups(NamedTuple):
    """Near-duplicate groups, with the estimated recall and the number of NN-descent iterations."""

    groups: DataFrame
    recall: float
    iterations: int


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    settings: NNDescentSettings = NNDescentSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> VectorGroups:
    """Group near-duplicate vectors, returning one row per id: ``vec_id, n_links, component_id, kept``.

    Vectors with the same label and dimension are linked if :mod:`decant.llm.descent` finds the pair and its cosine
    similarity, in double precision, meets the threshold. ``component_id`` is the smallest id in the connected
    component, and that vector is ``kept``. Exact duplicates are searched once and linked with each other. If a
    vector's neighbour list is saturated, all its links are counted exactly, at both endpoints, without
    materialising the pairs. Recall is estimated before that step.

    A row has no links if its label is null or its vector is null, empty, zero or has a null or non-finite value.
    Duplicate ids are resolved by keeping the greatest row by vector and label. Rows with a null id are dropped,
    other columns are ignored, and empty input returns no rows.
    """
    df = (
        deduplicate_by_id(embeddings, id_col, vector_col, label_col)
        .filter(isnotnull(id_col))
        .select(
            col(id_col).cast("long").alias("vec_id"),
            col(vector_col).alias("vector"),
            col(label_col).alias("label"),
        )
        .withColumn("space", xxhash64("label", size("vector")))
        .withColumn("content", when(expr(_IS_COMPARABLE), xxhash64("vector")))
    )
    with scratch_tables(embeddings.sparkSession) as scratch:
        points = scratch.store(
            df.filter("content IS NOT NULL")
            .groupBy("space", "content")
            .agg(
                F.min("vec_id").alias("id"),
                count("*").alias("copies"),
                first("vector").alias("vector"),
            )
        )
        graph = build_neighbour_graph(points, settings, scratch)
        components = scratch.store(
            connected_components_by_min_node(graph.spanning).toDF("id", "component")
        )
        saturated_ids = scratch.store(
            graph.lists.filter("saturated").selectExpr("a AS id").distinct()
        )

        unsaturated_links = graph.lists.filter(
            ~col("saturated") & (col("cosine") >= settings.threshold)
        )
        pairs = unsaturated_links.selectExpr("a AS id", "b AS other").join(
            saturated_ids.toDF("other"), "other", "left_anti"
        )
        saturated = scratch.store(
            points.join(saturated_ids, "id", "left_semi").join(components, "id")
        )
        partial_counts = _count_saturated_links(saturated, settings, scratch)
        if not saturated.isEmpty():
            external_links = count_external_links(
                points,
                saturated,
                scratch.store(_compute_component_extents(saturated)),
                settings,
                scratch,
            )
            partial_counts = partial_counts.union(external_links.select("id", "links"))
            pairs = pairs.unionByName(
                external_links.select("id", explode("others").alias("other"))
            ).distinct()
            edges = components.union(external_links.select("id", "root")).toDF("a", "b")
            components = connected_components_by_min_node(edges).toDF("id", "component")
        link_counts = (
            pairs.join(points.selectExpr("id AS other", "copies AS links"), "other")
            .select("id", "links")
            .union(partial_counts)
            .groupBy("id")
            .agg(F.sum("links").alias("links"))
        )
        groups_by_content = scratch.store(
            points.join(link_counts, "id", "left")
            .join(components, "id", "left")
            .selectExpr(
                "space",
                "content",
                "nvl(links, 0) + copies - 1 AS links",
                "nvl(component, id) AS component",
            )
        )
        groups = df.join(groups_by_content, ["space", "content"], "left").selectExpr(
            "vec_id",
            "nvl(links, 0) AS n_links",
            "nvl(component, vec_id) AS component_id",
            "nvl(component, vec_id) = vec_id AS kept",
        )
        return VectorGroups(scratch.keep(groups), graph.recall, graph.iterations)


def _count_saturated_links(
    saturated: DataFrame, settings: NNDescentSettings, scratch: ScratchSpace
) -> DataFrame:
    """Count links between saturated points in each component, as several partial ``id, links`` rows per point.

    Points within half the threshold angle of the centroid form the component's core. By the triangle inequality
    they are all linked, so a tight cluster is counted in linear time. The rest are compared in tiles. Component
    sizes can be heavily skewed, so centroids and core sizes are attached through lookups.
    """
    half_angle_cosine = math.cos(math.acos(settings.threshold) / 2) + 1e-12

    def flag_core_points(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _split_by_space(batches):
            cosines = (
                to_unit_vectors(batch["vector"]) * to_unit_vectors(batch["centre"])
            ).sum(axis=1)
            yield dict(
                zip(batch.column_names, batch.columns),
                settled=cosines >= half_angle_cosine,
            )

    def count_tile_links(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Columns]:
        for tile in (batch[start:stop] for start, stop in zip(offsets, offsets[1:])):
            yield {
                "id": tile["id"],
                "links": compute_tile_adjacency(tile, settings.threshold)
                @ tile["copies"].to_numpy(),
            }

    members = saturated.select("id", "space", "component", "copies", "vector")
    if members.isEmpty():
        return members.select("id", "copies")
    centroids = Lookup(_compute_centroids(members), ["component"])
    schema = members.withColumn("settled", lit(None).cast("boolean")).schema
    members = scratch.store(
        map_batches(centroids.attach(members), flag_core_points, schema)
    )
    core_points = members.filter("settled").select("id", "component", "copies")
    core_sizes = Lookup(
        core_points.groupBy("component").agg(F.sum("copies").alias("core")),
        ["component"],
    )
    core_link_counts = core_sizes.attach(core_points).selectExpr(
        "id", "core - copies AS links"
    )
    tiles = tiled(members, "component", "id", settings.block_rows // 2, scratch)
    return core_link_counts.union(
        map_groups(tiles, ["tile"], ["id"], count_tile_links, "id long, links long")
    )


def _compute_component_extents(members: DataFrame) -> DataFrame:
    """Return each component's ``space``, ``size``, ``centre`` and ``radius`` (the angle to its furthest member)."""

    def compute_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _split_by_space(batches):
            cosines = (
                to_unit_vectors(batch["vector"]) * to_unit_vectors(batch["centre"])
            ).sum(axis=1)
            yield {
                "component": batch["component"],
                "space": batch["space"],
                "angle": np.arccos(cosines.clip(-1, 1)),
            }

    centroids = Lookup(_compute_centroids(members), ["component"])
    return (
        map_batches(
            centroids.attach(members),
            compute_angles,
            "component long, space long, angle double",
        )
        .groupBy("component", "space")
        .agg(count("*").alias("size"), F.max("angle").alias("radius"))
        .join(centroids.table, "component")
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Sum each component's unit vectors into its ``centre``. Near-duplicates lie closer to it than to each other."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _split_by_space(batches):
            components = batch["component"].to_numpy()
            starts = run_offsets(components)[:-1]
            yield {
                "component": components[starts],
                "sums": list(np.add.reduceat(to_unit_vectors(batch["vector"]), starts)),
            }

    return (
        map_batches(members, compute_partial_sums, "component long, sums array<double>")
        .select("component", posexplode("sums").alias("axis", "amount"))
        .groupBy("component", "axis")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("component")
        .agg(
            sort_array(collect_list(struct("axis", "amount")))["amount"].alias("centre")
        )
    )


def _split_by_space(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by space, so each slice has vectors of equal dimension. Slices are sorted by component."""
    for batch in batches:
        batch = batch.sort_by([("space", "ascending"), ("component", "ascending")])
        offsets = run_offsets(batch["space"].to_numpy())
        yield from (batch[start:stop] for start, stop in zip(offsets, offsets[1:]))
