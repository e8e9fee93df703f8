"""Pruning of long posting lists, so that near-duplicate clusters and templated pages are processed in linear time.

Every member of a long list is compared with the list's most representative member, its *hub*. Three rules then
prune candidate pairs without comparing them, and none of them introduces false negatives:

- Two members that are both linked to the hub are already connected.
- Jaccard distance obeys the triangle inequality, so members whose hub distances differ too much cannot be linked.
- A shingle unique to one member is in every union and no intersection. Let ``own`` be a member's ratio of unique
  to shared shingles. At similarity ``s``, the ratios of two linked members sum to at most ``1/s - 1``.

Members with no remaining candidate match are dropped. A list that shrank enough is pruned again with a new hub.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from decant.llm.shingles import (
    isin_sorted,
    meets_jaccard_threshold,
    unpack_shingle_sets,
)
from decant.llm.tasks import Columns, map_batches
from decant.storage.scratch import ScratchSpace

# A list is pruned again only if at most this fraction remains, which keeps the total cost of all passes linear.
_SHRINK_FACTOR = 0.75

# Tolerance added to the bounds, so that floating-point error cannot prune a pair exactly at the threshold.
_EPSILON = 1e-9


class PruningResult(NamedTuple):
    """The verified ``links`` (``a, b``) to hubs, and the remaining ``members`` (``list, doc_id, settled``).

    Two members of a list that are both ``settled`` do not need to be compared.
    """

    links: DataFrame
    members: DataFrame


def choose_hubs(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each ``list`` with its ``size``, its most typical member as ``hub``, and any extra aggregates."""
    hub = max_by("doc_id", struct("typicality", "doc_id")).alias("hub")
    return members.groupBy("list").agg(count("*").alias("size"), hub, *extra_aggs)


def prune_posting_lists(
    postings: DataFrame,
    hubs: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_rows: int,
    scratch: ScratchSpace,
) -> PruningResult:
    """Prune each list in ``hubs`` until at most ``block_rows`` members are unsettled or a pass removes too few."""
    pass_results, members = [], postings
    while not pass_results or not hubs.isEmpty():
        members = (
            members.select("list", "doc_id", "typicality")
            .join(hubs, "list")
            .filter("doc_id != hub")
        )
        hub_comparisons = scratch.store(
            _compare_with_hubs(members, hubs, shingle_sets, threshold, scratch)
        )
        member_metrics = scratch.store(
            members.join(_with_unique_shingles(hub_comparisons), ["hub", "doc_id"])
        )
        members = scratch.store(
            _filter_linkable_members(member_metrics, threshold, scratch)
        )

        unsettled_count = count_if(~col("settled"))
        remaining_fraction = count("*") / F.max("size")
        should_continue = (
            (unsettled_count > block_rows) & (remaining_fraction <= _SHRINK_FACTOR)
        ).alias("goes_on")
        hubs = scratch.store(
            choose_hubs(members, should_continue).filter("goes_on").drop("goes_on")
        )
        links = hub_comparisons.filter("linked").selectExpr("hub AS a", "doc_id AS b")
        pass_results.append(
            PruningResult(
                links,
                members.join(hubs, "list", "left_anti").select(
                    "list", "doc_id", "settled"
                ),
            )
        )
    return PruningResult(*(reduce(DataFrame.union, dfs) for dfs in zip(*pass_results)))


def _compare_with_hubs(
    members: DataFrame,
    hubs: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``linked``, Jaccard ``distance`` and ``beyond`` (shingles not in the hub) for each hub-member pair."""

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            member_sets, hub_sets = unpack_shingle_sets(
                batch["shingles"]
            ), unpack_shingle_sets(batch["hub_shingles"])
            diffs = [
                member[~isin_sorted(member, hub)].view(np.int64)
                for member, hub in zip(member_sets, hub_sets)
            ]
            sizes, hub_sizes, diff_sizes = (
                np.array(list(map(len, sets)))
                for sets in (member_sets, hub_sets, diffs)
            )
            intersection_sizes = sizes - diff_sizes
            union_sizes = hub_sizes + diff_sizes
            yield {
                "hub": batch["hub"],
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "linked": meets_jaccard_threshold(
                    intersection_sizes, union_sizes, threshold
                ),
                "distance": 1 - intersection_sizes / union_sizes,
                "beyond": diffs,
            }

    hub_shingles = scratch.store(
        shingle_sets.toDF("hub", "hub_shingles").join(hubs, "hub", "left_semi")
    )
    pairs = (
        members.select("hub", "doc_id")
        .distinct()
        .join(shingle_sets, "doc_id")
        .join(hub_shingles, "hub")
    )
    schema = "hub long, doc_id long, n_shingles long, linked boolean, distance double, beyond array<long>"
    return map_batches(pairs, compare_pairs, schema)


def _with_unique_shingles(hub_comparisons: DataFrame) -> DataFrame:
    """Add ``own``, the ratio of a member's unique shingles to those shared with the hub or the hub's other members."""
    unique_counts = (
        hub_comparisons.select("hub", "doc_id", explode("beyond").alias("shingle"))
        .groupBy("hub", "shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("hub", "doc_id")
        .count()
    )
    unique_ratio = zeroifnull(
        col("count") / greatest(col("n_shingles") - col("count"), lit(1))
    )
    return hub_comparisons.join(unique_counts, ["hub", "doc_id"], "left").select(
        "hub", "doc_id", "linked", "distance", unique_ratio.alias("own")
    )


def _filter_linkable_members(
    members: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Keep the members that could still form a new link.

    Members linked to the hub need no pairwise comparison, nor do members whose unique shingle ratio exceeds
    half the limit for a pair. The larger of these two groups in each list is marked as ``settled``.
    """
    unique_ratio = col("own")
    linked = col("linked")
    distance = col("distance")
    max_ratio = float(1 / threshold - 1) + _EPSILON
    max_distance = float(1 - threshold) + _EPSILON
    members = members.filter(unique_ratio <= max_ratio)
    has_high_ratio = 2 * unique_ratio > max_ratio
    bounds = members.groupBy("list").agg(
        F.min(unique_ratio).alias("least_own"),
        F.min(when(~linked, unique_ratio)).alias("least_unlinked_own"),
        F.min(when(~linked, distance)).alias("nearest_unlinked"),
        (count_if(linked) >= count_if(has_high_ratio)).alias("mostly_linked"),
    )
    min_match_ratio = when(linked, col("least_unlinked_own")).otherwise(
        col("least_own")
    )
    settled = when(col("mostly_linked"), linked).otherwise(has_high_ratio)
    return (
        members.join(scratch.store(bounds), "list")
        .filter(
            (unique_ratio + min_match_ratio <= max_ratio)
            & (col("nearest_unlinked") - distance <= max_distance)
        )
        .select("list", "doc_id", "typicality", "size", settled.alias("settled"))
    )
