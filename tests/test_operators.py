"""Test skew-resistant operators against brute-force references and check partition balance with a hot key."""

import random
import statistics
from collections import defaultdict
from functools import partial
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from decant.operators import components
from decant.operators.components import connected_components
from decant.operators.correlation import pairwise_correlations
from decant.operators.lookup import Lookup, has_hot_key
from decant.operators.ordered import (
    latest_per_key,
    median_per_key,
    find_state_changes,
    with_running_totals,
    top_n_per_key,
)
from decant.reports import identity
from decant.reports.queries import buyer_identity_groups
from decant.sqlfiles import load_sql
from tests.builders import INF, NAN, create_df, session_settings
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


def generate_skewed_rows(num_rows: int, num_values: int) -> list[tuple[str, int, int]]:
    """Generate (key, unique position, value) rows, about half of which share one hot key."""
    rng = random.Random(num_rows)
    choice, randrange = rng.choice, rng.randrange
    return [
        (choice(["hot", f"k{randrange(9)}"]), position, randrange(num_values))
        for position in range(num_rows)
    ]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])]


@pytest.mark.usefixtures("either_scale")
def test_lookup_joins(spark):
    rows = [*generate_skewed_rows(200, 3), (None, -1, 0), (None, -1, 0)]
    labels = {"hot": "H", "k1": None, "k2": "two", "unused": "U"}
    lookup = Lookup(
        create_df(spark, "key string, label string", [*labels.items(), (None, "null")]),
        ["key"],
    )
    left_df = create_df(spark, "key string, at int, value int", rows)
    assert lookup.row_count == 5
    assert_same_rows(
        lookup.attach(left_df), [(*row, labels.get(row[0])) for row in rows]
    )
    assert_same_rows(
        lookup.matching(left_df),
        [(*row, labels[row[0]]) for row in rows if row[0] in labels],
    )
    assert_same_rows(
        lookup.others(left_df), [row for row in rows if row[0] not in labels]
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert Lookup(create_df(spark, "key string", [("short",)]), ["key"]).is_small
        assert not Lookup(
            create_df(spark, "key string", [("long" * 300,)]), ["key"]
        ).is_small


@pytest.mark.usefixtures("as_on_a_cluster")
def test_lookup_distributes_duplicate_hot_key_rows_across_partitions(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, id, 0) AS key"
    )
    joined_df = Lookup(
        spark.range(30_000).selectExpr("id AS key", "-id AS label"), ["key"]
    ).attach(skewed_df)
    partition_sizes = [
        count
        for _, count in collect_rows(
            joined_df.groupBy(spark_partition_id()).agg(F.count("label"))
        )
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 10_000


def test_latest_and_top_per_key(spark):
    rows = generate_skewed_rows(100, 5)
    df = create_df(spark, "key string, at int, value int", rows)
    assert_same_rows(
        latest_per_key(df, ["key"], ["at"]), [group[-1] for group in group_by_key(rows)]
    )
    expected = [
        (*row, rank)
        for group in group_by_key(rows)
        for rank, row in enumerate(group[:2], start=1)
    ]
    assert_same_rows(top_n_per_key(df, ["key"], [col("at")], 2), expected)


@pytest.mark.usefixtures("either_scale")
def test_running_totals(spark):
    rows = generate_skewed_rows(300, 10)
    expected = [
        (
            *row,
            sum(value for *_, value in group[:index]),
            sum(value for *_, value in group),
        )
        for group in group_by_key(rows)
        for index, row in enumerate(group)
    ]
    df = create_df(spark, "key string, at int, value int", rows)
    assert_same_rows(with_running_totals(df, ["key"], "at", ["value"]), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("values", [2, 1000])
def test_medians(spark, values):
    rows = generate_skewed_rows(120, values)
    expected = [
        (group[0][0], float(statistics.median(value for *_, value in group)))
        for group in group_by_key(rows)
    ]
    df = create_df(
        spark,
        "key string, at int, value int",
        [*rows, ("hot", -1, None), ("only null", -1, None)],
    )
    assert_same_rows(median_per_key(df, ["key"], "value"), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("run_length", [1, 4, 15, 70, 1000])
def test_finds_state_changes_across_partition_boundaries(spark, run_length):
    states = random.Random(run_length).choices(range(3), k=300)
    rows = [
        (key, position, states[position // run_length])
        for key, position, _ in generate_skewed_rows(300, 1)
    ]
    expected = []
    for group in group_by_key(rows):
        run_starts = [next(run) for _, run in groupby(group, key=lambda row: row[2])]
        null_row = (None, None, None)
        for prev_start, start, next_start in zip(
            [null_row, *run_starts], run_starts, [*run_starts[1:], null_row]
        ):
            expected.append((*start, prev_start[2], next_start[1]))
    df = create_df(spark, "key string, at int, state int", rows)
    for is_hot in (None, has_hot_key(df, ["key"]), df["key"] == rows[-1][0]):
        assert_same_rows(
            find_state_changes(df, ["key"], ["at"], "state", is_hot), expected
        )


def test_has_hot_key_flags_only_the_skewed_key(spark):
    df = spark.range(900).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert collect_rows(df.filter(has_hot_key(df, ["key"]))) == [(-1,)] * 300


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_of_chain_star_and_pair_graphs(spark, edges_per_task):
    chain = random.Random(1).sample(range(200), 200)
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    edges = [*zip(chain, chain[1:]), *star, (-1, -2), (-2, -1), (-9, -9), (5, None)]
    members = defaultdict(set)
    for node, component in collect_rows(
        connected_components(create_df(spark, "a int, b int", edges), edges_per_task)
    ):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        {-1, -2},
        set(range(200)),
        set(range(1000, 1100)),
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_correlations_are_pairwise_and_numerically_stable(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=400)
    columns = {
        "far_off": 1e9 + base + rng.normal(size=400),
        "flat": np.where(base > 0, 0.1, NAN),
        "gappy": np.where(base > 1, INF, np.where(base < -1, NAN, -base)),
        "plain": base,
    }
    df = create_df(
        spark,
        ", ".join(f"{name} double" for name in columns),
        list(zip(*columns.values())),
    ).repartition(5)
    expected = []
    for a, b in combinations(columns, 2):
        both_finite = np.isfinite(columns[a]) & np.isfinite(columns[b])
        corr = (
            None
            if "flat" in (a, b)
            else float(
                np.corrcoef(columns[a][both_finite], columns[b][both_finite])[0, 1]
            )
        )
        expected.append((a, b, int(both_finite.sum()), corr))
    assert_same_rows(pairwise_correlations(df, list(columns)), expected, tolerance=1e-7)


def test_buyer_identity_groups_match_sql_after_multiple_iterations(
    spark, awkward_data, monkeypatch
):
    seeds, original_merges = [], components._merges
    monkeypatch.setattr(
        components,
        "_merges",
        lambda edges, seed: seeds.append(seed) or original_merges(edges, seed),
    )
    monkeypatch.setattr(
        identity,
        "connected_components",
        partial(connected_components, edges_per_task=20),
    )
    assert_matches_sql(
        buyer_identity_groups(spark, awkward_data),
        load_sql("buyer_identity_groups"),
        awkward_data,
    )
    assert len(seeds) > 1


def test_lookup_size_includes_array_columns(spark):
    def build_lookup(width):
        return Lookup(
            spark.range(3).selectExpr(
                "id", f"if(id > 0, array_repeat(1D, {width}), NULL) AS vector"
            ),
            ["id"],
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        small_lookup = build_lookup(2)
        large_lookup = build_lookup(100)
    assert small_lookup.is_small and not large_lookup.is_small
    assert dict(large_lookup.attach(spark.range(4)).collect()) == {
        0: None,
        1: [1.0] * 100,
        2: [1.0] * 100,
        3: None,
    }
