"""A set-based upsert shared by all tables, equivalent to applying changes sequentially.

A *change* has its policy's columns, by default all the table's except ``id``, and two more:

- ``position``: a struct that orders it among all changes. Changes with the same position are duplicates.
- ``refreshes``: false if it only supplies the key and the ``fill`` columns, so that it inserts a stub but
  overwrites nothing.

:func:`collapse_changes` reduces the changes to one row per key. It is a plain aggregation, so it combines on the
map side however often a key repeats. :class:`Upsert` then joins the collapsed rows to the target table.
"""

import operator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.sequences import with_global_row_number
from orderloom.schemas import SCHEMAS
from orderloom.scratch import materialize
from orderloom.sources.warehouse import Publication, Version


@dataclass(frozen=True)
class MergePolicy:
    """Rules for updating a row of ``table`` that matches a change on ``key``. Unlisted columns are insert-only."""

    table: str
    key: tuple[str, ...]
    overwrite: tuple[str, ...] = ()
    """Columns that take the new value, even a null."""
    fill: tuple[str, ...] = ()
    """Columns that take the new value unless it is null."""
    key_may_repeat: bool = False
    """Whether the table may contain duplicate keys. If so, all matching rows are updated."""
    only: tuple[str, ...] = ()
    """If set, restricts changes to these columns. Inserted rows get nulls in the others."""

    @property
    def columns(self) -> list[str]:
        return [name for name in self.only or SCHEMAS[self.table].names if name != "id"]

    @property
    def insert_only(self) -> list[str]:
        return [
            name
            for name in self.columns
            if name not in (*self.key, *self.overwrite, *self.fill)
        ]


def as_changes(
    df: DataFrame,
    policy: MergePolicy,
    position: Column,
    timestamp_column: str,
    refreshes: bool = True,
) -> DataFrame:
    """Convert ``df`` to the policy's change schema, filling missing columns with nulls."""
    source_df = df.withColumn("synced_at", F.col(timestamp_column))
    source_columns = set(source_df.columns)
    schema = SCHEMAS[policy.table]
    columns = [
        (
            name
            if name in source_columns
            else F.lit(None).cast(schema[name].dataType).alias(name)
        )
        for name in policy.columns
    ]
    return source_df.select(
        *columns, position.alias("position"), F.lit(refreshes).alias("refreshes")
    )


def collapse_changes(
    changes: DataFrame, policy: MergePolicy, *extra_aggs: Column
) -> DataFrame:
    """Reduce changes to one row per key, as if applied to an empty table, keeping the earliest ``position``.

    A key containing a null matches nothing, not even itself, so each such change remains a separate row.
    ``extra_aggs`` are computed over the same groups.
    """
    position = F.col("position")
    has_null_key = reduce(operator.or_, map(F.isnull, policy.key))
    # The first change's overwrite columns are only used for stubs, so avoid shuffling them twice for other changes.
    stub = F.when(~F.col("refreshes"), F.struct(*policy.overwrite)).alias("stub")
    collapsed_df = changes.groupBy(
        *policy.key, F.when(has_null_key, position).alias("_alone")
    ).agg(
        F.min_by(F.struct(*policy.insert_only, stub, "position"), position).alias(
            "_first"
        ),
        F.max_by(
            F.struct(*policy.overwrite), F.when(F.col("refreshes"), position)
        ).alias("_last"),
        *(
            F.max_by(name, F.when(F.isnotnull(name), position)).alias(name)
            for name in policy.fill
        ),
        *extra_aggs,
    )
    return collapsed_df.selectExpr(
        "* EXCEPT (_alone, _first, _last)",
        *(f"_first.{name}" for name in (*policy.insert_only, "position")),
        *(
            f"if(_last IS NULL, _first.stub.{name}, _last.{name}) AS {name}"
            for name in policy.overwrite
        ),
        "_last IS NOT NULL AS refreshes",
    )


def compact_changes(
    changes: DataFrame, policy: MergePolicy, **extra_aggs: Column
) -> DataFrame:
    """Return one row per key with only the changes needed to collapse it correctly, even if more arrive later.

    Keeps the first change, the last that refreshes, and the last with a non-null value for each ``fill`` column.
    A later change can never become the first, so it needs no insert-only columns. ``extra_aggs`` are computed over
    all of a key's changes. Keys must not contain nulls.
    """
    position = F.col("position")
    update_columns = (*policy.overwrite, *policy.fill, "position", "refreshes")
    conditions = {"refreshes": F.col("refreshes")} | {
        name: F.isnotnull(name) for name in policy.fill
    }
    latest_aggs = {
        name: F.max_by(F.struct(*update_columns), F.when(condition, position))
        for name, condition in conditions.items()
    }
    return changes.groupBy(*policy.key).agg(
        F.min_by(F.struct(*policy.insert_only, *update_columns), position).alias(
            "_first"
        ),
        *(expr.alias(f"_last_{name}") for name, expr in latest_aggs.items()),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )


def explode_compacted_changes(
    compacted_df: DataFrame, policy: MergePolicy
) -> DataFrame:
    """Expand stored :func:`compact_changes` output into one row per distinct change."""
    change_columns = [
        "_first",
        *(f"_last_{name}" for name in ("refreshes", *policy.fill)),
    ]

    def select_changes(index: int, name: str) -> DataFrame:
        dedup_conditions = (
            f"NOT {name}.position <=> {earlier}.position"
            for earlier in change_columns[:index]
        )
        return compacted_df.filter(
            " AND ".join([f"{name} IS NOT NULL", *dedup_conditions])
        ).select(*policy.key, f"{name}.*")

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        starmap(select_changes, enumerate(change_columns)),
    )


def collapse_compacted_changes(
    compacted_df: DataFrame, policy: MergePolicy
) -> DataFrame:
    """Compute the :func:`collapse_changes` result from :func:`compact_changes` output.

    Each key's changes are already in one row, so no shuffle is needed.
    """
    refreshes = "_last_refreshes IS NOT NULL"
    return compacted_df.selectExpr(
        *policy.key,
        *(f"_last_{name}.{name}" for name in policy.fill),
        *(f"_first.{name}" for name in (*policy.insert_only, "position")),
        *(
            f"if({refreshes}, _last_refreshes.{name}, _first.{name}) AS {name}"
            for name in policy.overwrite
        ),
        f"{refreshes} AS refreshes",
    )


def get_max_id(version: Version, table: str) -> int:
    """Return the table's highest id, or 0 if it is empty.

    Uses folder metadata where available. Only a table that was registered in place has to be scanned.
    """
    folder_max_ids = [folder.get("last_id") for folder in version.folders(table)]
    return (
        (version.read(table).agg(F.max("id")).first()[0] or 0)
        if None in folder_max_ids
        else max(folder_max_ids, default=0)
    )


def max_id_subquery(df: DataFrame) -> Column:
    """Return a scalar subquery for the table's highest id, or 0 if it is empty."""
    return df.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()


class Upsert:
    """Collapsed changes, numbered in arrival order and materialized, ready to be applied to a table.

    New rows get ids in that order, above all existing ids. As with a database sequence, an update also consumes a
    number, so ids have gaps. They depend only on the changes, never on how they are partitioned.
    """

    def __init__(self, collapsed_df: DataFrame, policy: MergePolicy):
        self.policy = policy
        self.rows = with_global_row_number(
            collapsed_df, ["position"], "arrival", store=materialize
        )

    @classmethod
    def of(cls, changes: DataFrame, policy: MergePolicy) -> "Upsert":
        return cls(collapse_changes(changes, policy), policy)

    @property
    def keys(self) -> DataFrame:
        """The non-null merge keys, which are the only ones that can match a target row."""
        return self.rows.select(*self.policy.key).dropna()

    def new_to(self, target_df: DataFrame) -> DataFrame:
        """Return the collapsed rows whose key is not in ``target_df``."""
        key_columns = list(self.policy.key)
        existing_keys = target_df.select(*key_columns)
        return self.rows.join(
            existing_keys.distinct() if self.policy.key_may_repeat else existing_keys,
            key_columns,
            "left_anti",
        )

    def apply(
        self,
        target_df: DataFrame,
        last_id: Column | None = None,
        restated_above: int | None = None,
    ) -> DataFrame:
        """Return ``target_df`` with the changes applied.

        ``last_id`` is required if ``target_df`` is only part of the table. Rows with an id above ``restated_above``
        were inserted from an earlier collapse of the same changes; they take every column from this one, since a
        late-arriving change may now be their earliest.

        Uses a left join and an anti join because a full outer join cannot be broadcast. This lets a small
        batch be applied without shuffling the target rows.
        """
        return self._merged(target_df, last_id, restated_above).select(
            target_df.columns
        )

    def _merged(
        self, target_df: DataFrame, last_id: Column | None, restated_above: int | None
    ) -> DataFrame:
        """Return the merged rows with an ``_is_new`` flag and, for matched rows, the old values in ``_before``."""
        policy = self.policy
        update_exprs = {
            name: f"if(new.refreshes, new.{name}, old.{name})"
            for name in policy.overwrite
        }
        update_exprs |= {
            name: f"coalesce(new.{name}, old.{name})" for name in policy.fill
        }
        if restated_above is not None:
            is_restated = f"new.arrival IS NOT NULL AND old.id > {restated_above}"
            update_exprs |= {
                name: f"if({is_restated}, new.{name}, old.{name})"
                for name in policy.insert_only
            }

        joined_df = target_df.alias("old").join(
            self.rows.alias("new"), list(policy.key), "left"
        )
        old_row = ", ".join(f"old.{name}" for name in target_df.columns)
        existing_df = joined_df.selectExpr(
            *(
                f"{update_exprs.get(name, f'old.{name}')} AS {name}"
                for name in target_df.columns
            ),
            "false AS _is_new",
            f"if(new.arrival IS NULL, NULL, struct({old_row})) AS _before",
        )
        new_id = (max_id_subquery(target_df) if last_id is None else last_id) + F.col(
            "arrival"
        )
        inserted_df = self.new_to(target_df).select(
            new_id.alias("id"), *policy.columns, F.lit(True).alias("_is_new")
        )
        return existing_df.unionByName(inserted_df, allowMissingColumns=True)

    def write(
        self, publication: Publication, restated_above: int | None = None
    ) -> None:
        """Apply the changes to the policy's table in a warehouse publication."""
        table = self.policy.table
        apply_changes = partial(
            self.apply,
            last_id=F.lit(get_max_id(publication, table)),
            restated_above=restated_above,
        )
        publication.revise(table, self.keys, apply_changes, self.rows.count())

    def write_and_compare(
        self, publication: Publication, restated_above: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Like :meth:`write`, but reuse the join to return before and after images of matched or inserted rows."""
        table = self.policy.table
        revision = publication.revision(table, self.keys, self.rows.count())
        merged_df = materialize(
            self._merged(
                revision.rows, F.lit(get_max_id(publication, table)), restated_above
            )
        )
        columns = revision.rows.columns
        is_matched = F.isnotnull("_before")
        revision.replace(merged_df.select(columns))
        return merged_df.filter(is_matched).select("_before.*"), merged_df.filter(
            is_matched | F.col("_is_new")
        ).select(columns)
