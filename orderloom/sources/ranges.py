"""Range partitioning of tables into folders, and partition pruning by key.

Each folder's metadata holds its ``path``, row count (``rows``), maximum ID (``last_id``) and ``bounds``. For each
column, ``bounds`` gives the inclusive lower bound, the exclusive upper bound, and whether there are nulls. Values
are compared as strings.
"""

import json
from bisect import bisect_right
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.schemas import TIMESTAMP

RANGE_COLUMN = "key_range"

_BOUND_PREFIX_LENGTH = 64
_NULL_BUCKET = -1


def partition_by_key_range(
    df: DataFrame, key: str, num_partitions: int, retained_folders: list[dict]
) -> DataFrame:
    """Partition and sort ``df`` by ``key`` into about ``num_partitions`` ranges, labeled in a new ``RANGE_COLUMN``.

    No range spans one of the ``retained_folders``, which prevents new ranges from overlapping existing ones.
    A hot key may be spread over several ranges.
    """
    key_prefix = _truncated_string(df, key)
    gap_index = _bucket_index(key_prefix, _get_boundaries(retained_folders, key))
    partitioned_df = df.repartitionByRange(
        num_partitions, key_prefix, F.xxhash64(*df.columns)
    )
    return partitioned_df.withColumn(
        RANGE_COLUMN, F.concat_ws("-", gap_index, F.spark_partition_id())
    ).sortWithinPartitions(RANGE_COLUMN, key)


def assign_existing_ranges(
    df: DataFrame, key: str, replaced_folders: list[dict], retained_folders: list[dict]
) -> DataFrame:
    """Add ``RANGE_COLUMN`` using the boundaries of ``replaced_folders``, without shuffling ``df``."""
    boundaries = _get_boundaries(retained_folders, key)
    lower_bounds = sorted(
        {folder["bounds"][key][0] for folder in replaced_folders} - {None}
    )
    split_points = [
        lower
        for previous, lower in pairwise(lower_bounds)
        if bisect_right(boundaries, previous) == bisect_right(boundaries, lower)
    ]
    return df.withColumn(
        RANGE_COLUMN,
        _bucket_index(
            _truncated_string(df, key), sorted(boundaries + split_points)
        ).cast("string"),
    )


def collect_folder_stats(
    written_df: DataFrame, base_path: str, stats_columns: Sequence[str]
) -> list[dict]:
    """Collect metadata for each range folder under ``base_path`` from ``written_df``, the data read back from it."""

    def aggregate_bounds(column: str) -> Column:
        value_prefix = _truncated_string(written_df, column)
        return F.struct(
            F.min(value_prefix),
            F.concat(F.max(value_prefix), F.lit("\0")),
            F.bool_or(F.isnull(column)),
        )

    max_id_expr = F.max("id") if "id" in written_df.columns else F.lit(None)
    folder_stats = (
        written_df.groupBy(RANGE_COLUMN)
        .agg(F.count("*"), max_id_expr, *map(aggregate_bounds, stats_columns))
        .collect()
    )
    return [
        {
            "path": f"{base_path}/{RANGE_COLUMN}={range_id}",
            "rows": row_count,
            "last_id": max_id,
            "bounds": dict(zip(stats_columns, bounds)),
        }
        for range_id, row_count, max_id, *bounds in sorted(folder_stats)
    ]


def prune_folders(folders: list[dict], keys_df: DataFrame) -> list[dict]:
    """Return the ``folders`` that may contain a key in ``keys_df``. Folders without bounds are never pruned."""
    for column in keys_df.columns:
        if any(column in folder["bounds"] for folder in folders):
            folders = _prune_folders_by_column(column, folders, keys_df)
    return folders


def _prune_folders_by_column(
    column: str, folders: list[dict], keys_df: DataFrame
) -> list[dict]:
    """Prune on one column. Keys are bucketed by folder bounds so that only distinct bucket indexes are collected."""
    boundaries = _get_boundaries(folders, column)
    bucket_expr = F.when(F.isnull(column), _NULL_BUCKET).otherwise(
        _bucket_index(_truncated_string(keys_df, column), boundaries)
    )
    buckets = sorted(
        index for (index,) in keys_df.select(bucket_expr).distinct().collect()
    )

    def may_contain_keys(lower: str | None, upper: str | None, has_nulls: bool) -> bool:
        if has_nulls and buckets[:1] == [_NULL_BUCKET]:
            return True
        return (
            lower is not None
            and len(
                {
                    bisect_right(buckets, bisect_right(boundaries, bound) - 1)
                    for bound in (lower, upper)
                }
            )
            > 1
        )

    return [
        folder
        for folder in folders
        if column not in folder["bounds"] or may_contain_keys(*folder["bounds"][column])
    ]


def _truncated_string(df: DataFrame, column: str) -> Column:
    value = (
        F.unix_micros(column)
        if df.schema[column].dataType == TIMESTAMP
        else F.col(column)
    )
    return F.left(F.make_valid_utf8(value.cast("string")), F.lit(_BOUND_PREFIX_LENGTH))


def _get_boundaries(folders: list[dict], column: str) -> list[str]:
    return sorted(
        {bound for folder in folders for bound in folder["bounds"].get(column, ())[:2]}
        - {None}
    )


def _bucket_index(value: Column, boundaries: list[str]) -> Column:
    """Count the sorted ``boundaries`` that are less than or equal to ``value``, using binary search."""
    if not boundaries:
        return F.lit(0)
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<string>")
    strides = F.lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    )
    return F.aggregate(
        strides,
        F.lit(0),
        lambda index, stride: F.when(
            F.get(boundary_array, index + stride - 1) <= value, index + stride
        ).otherwise(index),
    )
