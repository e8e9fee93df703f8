"""Tests for deduplicating and counting raw order lines with bounded partition sizes. All data is synthetic."""

from pyspark.sql.functions import spark_partition_id

from decant.quality import sales
from tests.builders import NAN, create_df
from tests.compare import assert_same_rows


def test_partition_size_stays_bounded_as_table_grows(spark, monkeypatch):
    monkeypatch.setattr(sales, "_LINES_PER_TASK", 500)
    for row_count in (4_000, 16_000):
        deduplicated_df = sales.deduplicate_lines(
            spark.range(row_count).selectExpr(
                "string(id) AS order_id", "id / 4 AS unit_price"
            )
        )
        partition_sizes = [
            size
            for _, size in deduplicated_df.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(partition_sizes) == row_count and max(partition_sizes) < 650


def test_counts_duplicates_for_rare_and_frequent_lines(spark):
    rows = [("a", NAN), (None, None), ("a", 0.0), ("a", -0.0)] * 100
    rows += [("b", NAN), ("b", None), ("b", 0.0), ("b", -0.0), ("", None)] * 2 + [
        ("B", 0.0)
    ]
    deduplicated_df = sales.deduplicate_lines(
        create_df(spark, "order_id string, unit_price double", rows)
    )
    frequent_lines = [("a", NAN, 100), (None, None, 100), ("a", 0.0, 200)]
    assert_same_rows(
        deduplicated_df,
        [
            *frequent_lines,
            ("b", NAN, 2),
            ("b", None, 2),
            ("b", 0.0, 4),
            ("", None, 2),
            ("B", 0.0, 1),
        ],
    )
