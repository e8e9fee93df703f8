"""Approximate nearest-neighbour graph by cosine similarity, built with NN-descent (Dong, Charikar and Li, WWW 2011).

Each iteration runs a local join that compares every point's neighbours with each other, since a neighbour's
neighbour is likely to be a neighbour. It also generates candidates from new random projections, which initialise
the graph and let later iterations find isolated pairs. Neighbour lists that fill up with links are resized.
Iteration stops once the link count converges and the recall, measured against brute force, meets the target.

Points have an ``id``, a finite, non-zero ``vector`` and a ``space``; only points in the same space are compared.
"""

import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    greatest,
    lit,
    log2,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from decant.llm.arrays import list_lengths, concat_ranges, run_offsets
from decant.llm.tasks import Columns, bounded_sample, map_batches, map_groups
from decant.operators.components import local_connected_components
from decant.operators.ordered import top_n_per_key
from decant.storage.scratch import ScratchSpace

# A null cosine marks a spanning edge, which only records that its endpoints are in the same connected component.
_CANDIDATE_SCHEMA = "a long, b long, cosine double"


@dataclass(frozen=True)
class NNDescentSettings:
    """Configuration for the NN-descent search."""

    threshold: float = 0.98
    """Minimum cosine similarity for two points to be linked."""
    min_cosine: float = 0.5
    """Minimum cosine similarity for neighbours. Keeps the many isolated points out of the joins."""
    neighbours: int = 8
    """Initial neighbour list size. It doubles whenever links alone would fill the list."""
    max_neighbours: int = 32
    """Maximum neighbour list size. A list with this many links is saturated and falls back to an exact count."""
    orders: int = 4
    """Number of random projection sort orders per iteration."""
    block_rows: int = 512
    """Number of points compared in one matrix multiplication."""
    audit_size: int = 1024
    """Number of probe points whose links are counted by brute force to estimate recall."""
    target_recall: float = 0.99
    max_iterations: int = 16


class NeighbourGraph(NamedTuple):
    """``lists`` has ``a, b, cosine, saturated``; ``spanning`` edges preserve the connectivity of all observed links."""

    lists: DataFrame
    spanning: DataFrame
    recall: float
    iterations: int


def build_neighbour_graph(
    points: DataFrame, settings: NNDescentSettings, scratch: ScratchSpace
) -> NeighbourGraph:
    """Build the neighbour graph iteratively. Warn if the final recall is below the target."""
    true_link_counts = _count_probe_links(points, settings)
    is_link = col("cosine") >= settings.threshold
    neighbour_lists = None
    spanning_edges = []
    previous_link_count = 0
    for iteration in range(settings.max_iterations):
        candidates = _random_projection_candidates(points, iteration, settings)
        if neighbour_lists is not None:
            candidates = candidates.union(
                _local_join_candidates(points, neighbour_lists, settings)
            )
        candidates = scratch.store(candidates)
        spanning_edges.append(candidates.filter("cosine IS NULL").select("a", "b"))
        neighbour_lists, metrics = scratch.store_and_measure(
            _update_neighbour_lists(
                neighbour_lists, candidates.filter("cosine IS NOT NULL"), settings
            ),
            links=count_if(is_link),
            of_probes=collect_list(
                when(is_link & col("a").isin(list(true_link_counts)), col("a"))
            ),
        )
        recall = _estimate_recall(
            metrics["of_probes"], true_link_counts, settings.max_neighbours
        )
        has_converged = (
            iteration > 0
            and previous_link_count >= settings.target_recall * metrics["links"]
        )
        if has_converged and recall >= settings.target_recall:
            break
        previous_link_count = metrics["links"]
    if recall < settings.target_recall:
        warnings.warn(
            f"The graph reached a recall of only {recall:.3f}; allow more iterations.",
            stacklevel=2,
        )
    return NeighbourGraph(
        neighbour_lists,
        reduce(DataFrame.union, spanning_edges),
        recall,
        len(spanning_edges),
    )


def to_unit_vectors(column: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalised rows."""
    matrix = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _random_projection_candidates(
    points: DataFrame, seed: int, settings: NNDescentSettings
) -> DataFrame:
    """Sort points by random-hyperplane LSH code and compare them within blocks. A hash of the id breaks ties."""

    def compute_lsh_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            dims = list_lengths(batch["vector"])
            for dim in np.unique(dims):
                group = batch.filter(pa.array(dims == dim))
                vectors = to_unit_vectors(group["vector"])
                for order in range(settings.orders):
                    hyperplanes = np.random.default_rng([seed, order]).normal(
                        size=(dim, 64)
                    )
                    codes = (
                        np.packbits(vectors @ hyperplanes > 0, axis=1)
                        .view(">i8")
                        .ravel()
                        .astype(np.int64)
                    )
                    yield dict(
                        zip(group.column_names, group.columns),
                        order=np.full(len(codes), order),
                        code=codes,
                    )

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            runs = run_offsets(
                batch["order"].to_numpy(), batch["space"].to_numpy()
            ).tolist()
            starts = [
                start
                for first, stop in zip(runs, runs[1:])
                for start in range(first, stop, settings.block_rows)
            ]
            yield from _generate_block_candidates(
                batch, np.array([*starts, len(batch)]), settings
            )

    df = points.select("id", "space", "vector")
    hashed = map_batches(
        df,
        compute_lsh_codes,
        StructType([*df.schema, *StructType.fromDDL("order int, code long")]),
    )
    sort_keys = "order", "space", "code", xxhash64("id", "order", lit(seed))
    return map_batches(
        hashed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        compare_blocks,
        _CANDIDATE_SCHEMA,
    )


def _local_join_candidates(
    points: DataFrame, neighbour_lists: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Compare each point's forward and reverse neighbours pairwise, if any of them is new.

    The number of reverse neighbours is unbounded, so as usual in NN-descent only the nearest are used.
    """
    edges = neighbour_lists.filter("NOT saturated")
    neighbours = (
        edges.selectExpr("a AS centre", "b AS id", "cosine", "is_new")
        .union(edges.select("b", "a", "cosine", "is_new"))
        .groupBy("centre", "id")
        .agg(F.max("cosine").alias("cosine"), F.max("is_new").alias("is_new"))
    )
    nearest = top_n_per_key(
        neighbours, ["centre"], [desc("cosine"), asc("id")], 2 * settings.max_neighbours
    )
    centre_window = Window.partitionBy("centre")
    needs_join = F.max("is_new").over(centre_window) & (
        F.count("*").over(centre_window) > 1
    )
    members = (
        nearest.withColumn("is_due", needs_join)
        .filter("is_due")
        .join(points, "id")
        .select("centre", "id", "vector")
    )
    return map_groups(
        members,
        ["centre"],
        ["id"],
        partial(_generate_block_candidates, settings=settings),
        _CANDIDATE_SCHEMA,
    )


def _generate_block_candidates(
    rows: pa.RecordBatch, offsets: np.ndarray, settings: NNDescentSettings
) -> Iterable[Columns]:
    """Return each point's nearest neighbours within its block, plus a spanning edge to its local component's root."""
    edges = []
    for start, stop in zip(offsets, offsets[1:]):
        vectors = to_unit_vectors(rows["vector"][start:stop])
        cosines = vectors @ vectors.T
        np.fill_diagonal(cosines, -np.inf)
        a, b = np.nonzero(cosines >= min(settings.min_cosine, settings.threshold))
        cosine = cosines[a, b]
        roots = local_connected_components(
            a[cosine >= settings.threshold],
            b[cosine >= settings.threshold],
            len(vectors),
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        top_k = np.lexsort((-cosine, a))[
            concat_ranges(0, np.bincount(a)) < settings.max_neighbours
        ]
        edges.append((start + a[top_k], start + b[top_k], cosine[top_k]))
        edges.append(
            (
                start + non_roots,
                start + roots[non_roots],
                np.full(len(non_roots), np.nan),
            )
        )
    a, b, cosine = map(np.concatenate, zip(*edges))
    return [
        {
            "a": rows["id"].take(a),
            "b": rows["id"].take(b),
            "cosine": pa.array(cosine, mask=np.isnan(cosine)),
        }
    ]


def _update_neighbour_lists(
    neighbour_lists: DataFrame | None,
    candidates: DataFrame,
    settings: NNDescentSettings,
) -> DataFrame:
    """Merge candidates into each point's top-k neighbours, doubling k up to the maximum while links fill the list."""
    edges = candidates.withColumn("is_new", lit(True))
    if neighbour_lists is not None:
        edges = edges.union(neighbour_lists.select("a", "b", "cosine", lit(False)))
    distinct_edges = edges.groupBy("a", "b").agg(
        F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new")
    )
    nearest = top_n_per_key(
        distinct_edges, ["a"], [desc("cosine"), asc("b")], settings.max_neighbours
    )
    link_count = count_if(col("cosine") >= settings.threshold).over(
        Window.partitionBy("a")
    )
    doublings = ceil(
        log2(greatest((link_count + 1) / settings.neighbours, lit(1.0))) - 1e-9
    )
    with_capacity = nearest.withColumns(
        {
            "size": settings.neighbours * F.pow(lit(2), doublings),
            "saturated": link_count >= settings.max_neighbours,
        }
    )
    return with_capacity.filter("rank <= size").drop("rank", "size")


def _count_probe_links(
    points: DataFrame, settings: NNDescentSettings
) -> dict[int, int]:
    """Count exact links for a bounded sample of probe points with a full scan. Probes with no links are omitted."""
    df = points.select("id", "space", "vector")
    sample = (
        bounded_sample(df, "id", settings.audit_size)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    probes = points.sparkSession.sparkContext.broadcast(
        dict(group for batch in sample for group in _split_by_space(batch))
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for space, (ids, vectors) in _split_by_space(batch):
                if space in probes.value:
                    probe_ids, probe_vectors = probes.value[space]
                    link_counts = -np.isin(probe_ids, ids).astype(np.int64)
                    for start in range(0, len(ids), settings.block_rows):
                        cosines = (
                            probe_vectors
                            @ vectors[start : start + settings.block_rows].T
                        )
                        link_counts += np.count_nonzero(
                            cosines >= settings.threshold, axis=1
                        )
                    yield {
                        "id": probe_ids[link_counts > 0],
                        "links": link_counts[link_counts > 0],
                    }

    return dict(
        map_batches(df, count_links, "id long, links long")
        .groupBy("id")
        .sum("links")
        .collect()
    )


def _split_by_space(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    batch = batch.sort_by("space")
    offsets = run_offsets(batch["space"].to_numpy())
    for start, stop in zip(offsets, offsets[1:]):
        group = batch[start:stop]
        yield group["space"][0].as_py(), (
            group["id"].to_numpy(),
            to_unit_vectors(group["vector"]),
        )


def _estimate_recall(
    link_probe_ids: list[int], true_link_counts: dict[int, int], list_size: int
) -> float:
    """Return the mean recall per probe, capping true link counts at ``list_size``, or 1 if no probe has links."""
    hits = dict(zip(*np.unique(link_probe_ids, return_counts=True)))
    recalls = [
        min(1, hits.get(probe, 0) / min(count, list_size))
        for probe, count in true_link_counts.items()
    ]
    return float(np.mean(recalls)) if recalls else 1.0
