"""Split the pairwise comparisons within a large group into tiles that can run in parallel."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from decant.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from decant.llm.tasks import slice_by_size
from decant.storage.scratch import ScratchSpace

# Within a tile, LEFT rows are compared with RIGHT rows. BOTH rows (diagonal tiles) are compared with each other.
LEFT, RIGHT, BOTH = 0, 1, 2


def tiled(
    members: DataFrame,
    group_col: str,
    id_col: str,
    block_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Replicate rows with a ``tile`` and ``side`` so that each required pair in a group is compared exactly once.

    Pairs of ``settled`` rows are skipped, so a group with only such rows produces no tiles. Each tile has
    about ``2 * block_rows`` rows regardless of group size. ``members`` is read twice.
    """
    block_counts = members.groupBy(group_col).agg(
        ceil(count_if(~col("settled")) / block_rows).alias("open_blocks"),
        ceil(count_if("settled") / block_rows).alias("settled_blocks"),
    )
    id_hash = xxhash64(id_col)
    is_settled = col("settled")
    open_blocks = col("open_blocks")
    block_id = when(
        is_settled, open_blocks + pmod(id_hash, "settled_blocks")
    ).otherwise(pmod(id_hash, open_blocks))
    num_replicas = open_blocks + when(is_settled, 0).otherwise(col("settled_blocks"))
    replicated = members.join(
        scratch.store(block_counts.filter("open_blocks > 0")), group_col
    ).select(
        *members.columns,
        block_id.alias("block"),
        explode(sequence(lit(0), num_replicas - 1)).alias("partner"),
    )
    tile_id = xxhash64(
        group_col, least("block", "partner"), greatest("block", "partner")
    )
    side = expr(
        f"CASE WHEN block < partner THEN {LEFT} WHEN block > partner THEN {RIGHT} ELSE {BOTH} END"
    )
    return replicated.select(
        *members.columns, tile_id.alias("tile"), side.alias("side")
    )


def iter_tile_pairs(
    offsets: np.ndarray, sides: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs to compare, about ``batch_size`` pairs at a time.

    Runs on executors. Rows must be sorted by side within each tile.
    """
    tile_idx = parent_indices(np.diff(offsets))
    row_idx = np.arange(len(sides))
    right_starts = offsets[:-1] + np.diff(lengths_to_offsets(sides == LEFT)[offsets])
    stops = offsets[1:][tile_idx]
    starts = np.select(
        [sides == BOTH, sides == LEFT], [row_idx + 1, right_starts[tile_idx]], stops
    )
    pair_counts = stops - starts
    for row_slice in slice_by_size(pair_counts, batch_size):
        yield np.repeat(row_idx[row_slice], pair_counts[row_slice]), concat_ranges(
            starts[row_slice], pair_counts[row_slice]
        )
