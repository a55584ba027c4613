"""Exact all-pairs comparison within buckets, using bounded-size tiles instead of materialising the pairs."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_COLUMNS = ["low_lane", "high_lane"]


def replicate_to_tiles(
    df: DataFrame, key_columns: Sequence[str], lane_rows: int
) -> DataFrame:
    """Hash-partition each bucket of ``size`` rows into lanes and replicate each row to the tiles of its ``lane``.

    A tile is a pair of lanes, so it has at most about ``2 * lane_rows`` rows, and any two rows of a bucket appear
    together in the tile of their two lanes. A single-lane bucket has one tile. A bucket may also have ``settled``
    additional rows, flagged ``is_settled``, which must be compared with all unsettled rows but not with each other.
    """
    if "settled" not in df.columns:
        df = df.withColumns({"settled": F.lit(0), "is_settled": F.lit(False)})
    unsettled_lanes, settled_lanes = (
        F.ceil(F.col(column) / lane_rows).cast("int") for column in ("size", "settled")
    )
    row_hash = F.xxhash64(*key_columns, "size")
    is_settled = F.col("is_settled")
    lane = F.when(
        is_settled, unsettled_lanes + F.pmod(row_hash, settled_lanes)
    ).otherwise(F.pmod(row_hash, unsettled_lanes))
    paired_lanes = F.sequence(
        F.lit(0),
        F.when(is_settled, unsettled_lanes).otherwise(unsettled_lanes + settled_lanes)
        - 1,
    )

    with_lane_df = df.filter(F.col("size") > 0).withColumn("lane", lane.cast("int"))
    tile_columns = {
        "low_lane": F.least("lane", "other_lane"),
        "high_lane": F.greatest("lane", "other_lane"),
    }
    tiled_df = with_lane_df.withColumn(
        "other_lane", F.explode(paired_lanes)
    ).withColumns(tile_columns)
    return tiled_df.drop("other_lane", "size", "settled", "is_settled")


def union_links(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run vectorised union-find on the edges, updating ``roots`` in place to each node's lowest reachable node."""
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots[:] = next_roots
