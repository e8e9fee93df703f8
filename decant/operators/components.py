"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns every node a random priority and merges it into the lowest-priority node reachable
within a partition. The graph shrinks by a constant fraction each time, so even long chains converge in a
logarithmic number of iterations. Edges are partitioned by both endpoints, so high-degree nodes cause no skew.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least

from decant.operators.lookup import Lookup
from decant.session import materialize_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return ``(node, component)`` for each node in the edges ``(a, b)``, ignoring self-loops.

    Each component is labelled with an arbitrary one of its nodes.
    """
    mappings: list[Lookup] = []
    while True:
        canonical_edges = edges.filter("a != b").select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges.distinct(), count=count("*")
        )
        num_partitions = max(1, math.ceil(metrics["count"] / edges_per_task))
        partitioned_edges = (
            edges.repartition(num_partitions, "a", "b")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        mapping = Lookup(_merges(partitioned_edges, seed=len(mappings)), ["node"])
        mappings.append(mapping)
        if num_partitions == 1:
            break
        edges = _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)

    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        members = previous_mapping.table.toDF("member", "merged_into")
        components = Lookup(
            _relabel_nodes(members, "merged_into", components).toDF(
                "node", "component"
            ),
            ["node"],
        )
    return components.table


def connected_components_by_min_node(
    edges: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Like :func:`connected_components`, but label each component with its minimum node ID."""
    members = connected_components(edges, edges_per_task)
    min_nodes = Lookup(
        members.groupBy("component").agg(F.min("node").alias("lowest")), ["component"]
    )
    return min_nodes.attach(members).select("node", col("lowest").alias("component"))


def local_connected_components(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum node reachable via the edges ``(a, b)`` for each node in ``range(num_nodes)``.

    Runs union-find within a single task: each root is linked to its lowest adjacent root and paths are
    compressed, until no edges remain between components.
    """
    parents = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        roots_differ = parents[a] != parents[b]
        a = parents[a[roots_differ]]
        b = parents[b[roots_differ]]
    return parents


def _relabel_nodes(rows: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, leaving unmapped nodes unchanged."""
    joined = mapping.attach(rows.withColumnRenamed(column, "node"))
    return joined.withColumn(column, coalesce("component", "node")).select(
        *rows.columns
    )


def _merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-priority node reachable within any single partition."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (buffered_batches := list(batches)):
            return
        table = pa.Table.from_batches(buffered_batches)
        endpoints = pa.concat_arrays(
            table["a"].chunks + table["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        priorities = np.empty(len(endpoints.dictionary), np.int64)
        priorities[codes] = np.concatenate([table["a_priority"], table["b_priority"]])
        priority_order = np.argsort(priorities)
        nodes = endpoints.dictionary.take(priority_order)
        a, b = np.split(np.argsort(priority_order)[codes], 2)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes.take(local_connected_components(a, b, len(nodes))),
            }
        )

    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.selectExpr(
            f"xxhash64({seed}, a) AS a_priority",
            "a",
            f"xxhash64({seed}, b) AS b_priority",
            "b",
        )
        .mapInArrow(contract_partition, f"node {node_type}, component {node_type}")
        .groupBy("node")
        .agg(
            expr(
                f"min_by(component, (xxhash64({seed}, component), component)) AS component"
            )
        )
    )
