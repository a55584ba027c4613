"""Skew-resistant row numbers, running totals and lagged values.

A window function sorts each group in a single task, and one backfill run or one frequently updated order can hold a
large share of a table. To avoid that skew, rows are first range-partitioned into *slices* of roughly equal size.
Windows then run within each slice, and a group that spans slices carries a single value across each boundary.

Spark chooses range boundaries by sampling. The partitioned rows are therefore materialized before anything is derived
from them, so that every consumer and every retried task sees the same slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.operators.joins import join_group_summaries
from orderloom.scratch import checkpoint

_SLICE_COLUMN = "_slice"

# Number of low bits in which ``monotonically_increasing_id`` stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Add a 1-based global row number as ``output_col``, using one shuffle. ``order_by`` must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = store(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    partition_starts = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    first_row_number = F.expr(
        f"array({', '.join(f'{start}L' for start in partition_starts)})"
    )[partition_id]
    return indexed_df.withColumn(
        output_col,
        first_row_number + F.col(output_col).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups, range-partitioned into slices. Each ``with_`` method adds columns; all share one window shuffle."""

    sliced: DataFrame
    by: tuple[str, ...]
    order: tuple[Column | str, ...]
    has_cuts: bool

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        sliced_df = checkpoint(
            df.repartitionByRange(*by, *order).withColumn(
                _SLICE_COLUMN, F.spark_partition_id()
            )
        )
        return cls(
            sliced_df,
            tuple(by),
            tuple(order),
            has_cuts=sliced_df.rdd.getNumPartitions() > 1,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def with_totals(self, **values: Column) -> "OrderedGroups":
        """Add a per-group running total of each non-null value, including the current row."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_totals = {
            name: F.sum(value).over(running_window) for name, value in values.items()
        }
        return self._add(
            local_totals,
            {name: F.sum(value) for name, value in values.items()},
            F.sum,
            _add_offset,
        )

    def with_rank(self, name: str) -> "OrderedGroups":
        """Add each row's 1-based rank within its group. Ties share a rank and leave gaps, as in SQL ``RANK``."""
        local_rank = F.rank().over(self._window()).cast("long")
        return self._add({name: local_rank}, {name: F.count("*")}, F.sum, _add_offset)

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null ``value`` from the group's preceding rows. The sort order must be ascending."""
        preceding_rows = self._window().rowsBetween(Window.unboundedPreceding, -1)
        last_in_slice = F.max_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        return self._add(
            {name: _last_non_null(value).over(preceding_rows)},
            {name: last_in_slice},
            _last_non_null,
            F.coalesce,
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.by, _SLICE_COLUMN).orderBy(*self.order)

    def _add(
        self,
        window_exprs: dict[str, Column],
        slice_aggs: dict[str, Column],
        cross_slice_agg: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        local_df = self.sliced.withColumns(window_exprs)
        if not self.has_cuts:
            return replace(self, sliced=local_df)

        preceding_slices = (
            Window.partitionBy(*self.by)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = F.struct(
            *(
                cross_slice_agg(F.col(name)).over(preceding_slices).alias(name)
                for name in slice_aggs
            )
        )
        carry_df = (
            self.sliced.groupBy(*self.by, _SLICE_COLUMN)
            .agg(*(agg_expr.alias(name) for name, agg_expr in slice_aggs.items()))
            .select(
                *self.by,
                _SLICE_COLUMN,
                carry.alias("_carry"),
                F.count("*").over(preceding_slices).alias("_earlier"),
            )
            .filter(F.col("_earlier") > 0)
            .drop("_earlier")
        )
        # Only a slice's first group can start in an earlier slice, so this broadcasts at most one row per partition.
        joined_df = join_group_summaries(
            local_df, F.broadcast(carry_df), [*self.by, _SLICE_COLUMN]
        )
        combined_cols = {
            name: combine(F.col(name), F.col("_carry")[name]) for name in window_exprs
        }
        return replace(self, sliced=joined_df.withColumns(combined_cols).drop("_carry"))


def _add_offset(local: Column, carried: Column) -> Column:
    return local + F.coalesce(carried, F.lit(0))


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)
