"""Pearson correlations across many columns, using pairwise-complete observations."""

from collections.abc import Iterator, Sequence
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "products",
    "min_a",
    "max_a",
    "min_b",
    "max_b",
)

# About 250,000 rows per chunk, which bounds task memory while leaving few partial aggregates to shuffle.
_BATCHES_PER_CHUNK = 25


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``pair_count`` and ``correlation`` for each pair of columns.

    Only rows where both values are finite are counted. The correlation is null if either column is constant
    in those rows. One ``corr`` aggregate per pair would be too wide for code generation, so central moments
    are computed per chunk with NumPy and then merged (Chan, Golub and LeVeque, 1979).
    """
    columns = sorted(columns)
    pairs = list(combinations(range(len(columns)), 2))

    def compute_chunk_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            values = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            finite_masks = [np.isfinite(column) for column in values]
            moments = np.full((len(_MOMENTS), len(pairs)), np.nan)
            for pair_index, (i, j) in enumerate(pairs):
                if (both_finite := finite_masks[i] & finite_masks[j]).any():
                    a = values[i][both_finite]
                    b = values[j][both_finite]
                    dev_a, dev_b = a - (mean_a := a.mean()), b - (mean_b := b.mean())
                    sums = (
                        np.einsum("i,i", x, y)
                        for x, y in ((dev_a, dev_a), (dev_b, dev_b), (dev_a, dev_b))
                    )
                    moments[:, pair_index] = (
                        len(a),
                        mean_a,
                        mean_b,
                        *sums,
                        a.min(),
                        a.max(),
                        b.min(),
                        b.max(),
                    )
            summary = pa.record_batch(
                [np.arange(len(pairs)), *moments], ["pair", *_MOMENTS]
            )
            yield summary.filter(moments[0] > 0)

    chunk_moments = df.selectExpr(
        *(f"double(`{name}`)" for name in columns)
    ).mapInArrow(
        compute_chunk_moments,
        "pair bigint, " + ", ".join(f"{name} double" for name in _MOMENTS),
    )
    pair_window = Window.partitionBy("pair")
    means = {
        side: F.sum(expr(f"n * mean_{side}")).over(pair_window)
        / F.sum("n").over(pair_window)
        for side in "ab"
    }
    shifts = {
        f"shift_{side}": col(f"mean_{side}") - mean for side, mean in means.items()
    }
    correlation = expr(
        "if(min(min_a) < max(max_a) AND min(min_b) < max(max_b), try_divide(sum(products + n * shift_a * shift_b), "
        "sqrt(sum(squares_a + n * shift_a * shift_a)) * sqrt(sum(squares_b + n * shift_b * shift_b))), NULL)"
    )
    all_pairs = df.sparkSession.range(0, len(pairs), numPartitions=1).toDF("pair")
    name_structs = ", ".join(
        f"('{columns[i]}' AS column_a, '{columns[j]}' AS column_b)" for i, j in pairs
    )
    return (
        chunk_moments.unionByName(all_pairs, allowMissingColumns=True)
        .withColumns(shifts)
        .groupBy("pair")
        .agg(
            expr("bigint(nvl(sum(n), 0)) AS pair_count"),
            correlation.alias("correlation"),
        )
        .withColumn("names", expr(f"array({name_structs})[pair]"))
        .select("names.*", "pair_count", "correlation")
    )
