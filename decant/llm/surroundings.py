"""Compute exact similarity links between dense vector components and the points outside them.

Each component lies within an angular radius of its centroid. By the triangle inequality, a point farther away than
that radius plus the threshold angle cannot link to any member. All remaining points are candidates, and are
compared with the component's members in tiles of bounded size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from decant.llm.arrays import to_list_array, lengths_to_offsets
from decant.llm.descent import NNDescentSettings, to_unit_vectors
from decant.llm.tasks import Columns, map_groups
from decant.llm.tiles import BOTH, LEFT, tiled
from decant.operators.components import local_connected_components
from decant.operators.lookup import Lookup
from decant.storage.scratch import ScratchSpace

# Angular tolerance: rounding error in a cosine near 1 shifts the angle by about 1e-8.
_EPSILON = 1e-6


def count_external_links(
    points: DataFrame,
    members: DataFrame,
    bounds: DataFrame,
    settings: NNDescentSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Count the links between each ``component`` of ``members`` and the points outside it.

    Returns partial results as ``id, links, others, root``, so a point can have several rows. ``links`` counts
    external links at both endpoints. ``others`` lists links between candidates that belong to no component, once
    per component for which both are candidates. The edges from ``id`` to ``root`` preserve the connectivity of
    all these links. ``bounds`` holds each component's ``space``, ``size``, ``centre`` and ``radius``.
    """

    def count_tile_links(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Columns]:
        for tile in (batch[start:stop] for start, stop in zip(offsets, offsets[1:])):
            ids, is_member, is_unassigned = (
                np.asarray(tile[name]) for name in ("id", "settled", "is_loose")
            )
            adjacency = compute_tile_adjacency(tile, settings.threshold)
            linked_rows = np.flatnonzero(adjacency.any(axis=1))
            external_links = adjacency[linked_rows] & (
                is_member[linked_rows, None] != is_member
            )
            unassigned_links = (
                adjacency[linked_rows]
                & is_unassigned[linked_rows, None]
                & is_unassigned
            )
            yield {
                "id": ids[linked_rows],
                "links": external_links @ tile["copies"].to_numpy(),
                "others": to_list_array(
                    ids[np.nonzero(unassigned_links)[1]],
                    lengths_to_offsets(unassigned_links.sum(axis=1)),
                ),
                "root": ids[
                    local_connected_components(*np.nonzero(adjacency), len(ids))[
                        linked_rows
                    ]
                ],
            }

    candidates = scratch.store(
        _find_external_candidates(points, members, bounds, settings, scratch)
    )
    member_rows = members.selectExpr(
        "id", "component", "copies", "vector", "false AS is_loose", "true AS settled"
    )
    combined = member_rows.unionByName(candidates.withColumn("settled", lit(False)))
    tiles = tiled(combined, "component", "id", settings.block_rows // 2, scratch)
    return scratch.store(
        map_groups(
            tiles,
            ["tile"],
            ["id"],
            count_tile_links,
            "id long, links long, others array<long>, root long",
        )
    )


def compute_tile_adjacency(tile: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Return the symmetric adjacency matrix for the pairs assigned to this tile. Runs on executors."""
    vectors = to_unit_vectors(tile["vector"])
    sides = tile["side"].to_numpy()
    pair_mask = (
        ~np.eye(len(sides), dtype=bool)
        if sides[0] == BOTH
        else (sides == LEFT)[:, None] != (sides == LEFT)
    )
    return pair_mask & (vectors @ vectors.T >= threshold)


def _find_external_candidates(
    points: DataFrame,
    members: DataFrame,
    bounds: DataFrame,
    settings: NNDescentSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return one row per point and external ``component`` it may link to.

    For a pair of components, only members of the smaller one become candidates for the larger one.
    """
    margin = math.acos(settings.threshold) + _EPSILON

    def find_tile_candidates(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Columns]:
        for tile in (batch[start:stop] for start, stop in zip(offsets, offsets[1:])):
            components = tile[: tile["settled"].false_count]
            tile_points = tile[tile["settled"].false_count :]
            if not (len(components) and len(tile_points)):
                continue
            cosines = (
                to_unit_vectors(tile_points["vector"])
                @ to_unit_vectors(components["centre"]).T
            )
            max_angles = components["radius"].to_numpy() + margin
            # A component whose vectors sum to zero has no centre; its maximum angle is NaN, so nothing is pruned.
            point_idx, component_idx = np.nonzero(
                ~((cosines < np.cos(max_angles)) & (max_angles < math.pi))
            )
            size_diff = (
                components["size"].to_numpy()[component_idx]
                - tile_points["size"].to_numpy()[point_idx]
            )
            has_higher_id = (
                components["component"].to_numpy()[component_idx]
                > tile_points["component"].to_numpy()[point_idx]
            )
            is_candidate = (size_diff > 0) | (size_diff == 0) & has_higher_id
            candidates = tile_points.take(point_idx[is_candidate])
            yield dict(
                zip(candidates.column_names, candidates.columns),
                component=components["component"].take(component_idx[is_candidate]),
            )

    sizes = Lookup(bounds.select("component", "size"), ["component"]).attach(
        members.select("id", "component")
    )
    point_rows = (
        points.join(sizes, "id", "left")
        .withColumn("is_loose", isnull("size"))
        .fillna(0, ["size", "component"])
    )
    combined = point_rows.withColumn("settled", lit(True)).unionByName(
        bounds.selectExpr("*", "component AS id", "false AS settled"),
        allowMissingColumns=True,
    )
    schema = combined.select("id", "component", "copies", "vector", "is_loose").schema
    return map_groups(
        tiled(combined, "space", "id", settings.block_rows, scratch),
        ["tile"],
        ["settled"],
        find_tile_candidates,
        schema,
    )
