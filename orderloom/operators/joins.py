"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT_BUCKET = 128
NUM_SALTS = 1024
SALT_COLUMN = "_salt"


def join_group_summaries(
    df: DataFrame, summaries: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``summaries``, which has one row per group. Keys are null-safe, as in ``groupBy``.

    This also keeps skewed partitions splittable. A plain equi-join would reuse the partitioning of the aggregation
    behind ``summaries``, and adaptive query execution (AQE) splits a skewed partition only if both sides come
    directly from a shuffle. Null-safe keys force a new shuffle.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        summaries.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function, without shuffling a whole group to one task.

    Rows are salted by the ``salt_by`` columns, and a group's aggregates are replicated once per distinct salt in
    that group. Keys are null-safe. ``df`` is evaluated twice.
    """
    salted_df = _with_salt(df, salt_by)
    summaries = salted_df.groupBy(*keys).agg(
        _collect_salts(), *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_group_summaries(
        salted_df, _explode_salts(summaries), [*keys, SALT_COLUMN], "inner"
    ).drop(SALT_COLUMN)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Sequence[str | Column],
    how: str = "left",
) -> DataFrame:
    """Equi-join with salting to distribute a hot key's rows across tasks, regardless of session settings.

    A ``lookup`` row is replicated once per distinct salt for its key in ``df``, so never more often than it is
    matched. Salting is skipped if ``lookup`` is small enough for Spark to broadcast.
    """
    if _will_be_broadcast(lookup):
        return df.join(lookup, key, how)
    salted_df = _with_salt(df, salt_by)
    lookup_with_salts = salted_df.groupBy(key).agg(_collect_salts()).join(lookup, key)
    return salted_df.join(
        _explode_salts(lookup_with_salts), [key, SALT_COLUMN], how
    ).drop(SALT_COLUMN)


def _will_be_broadcast(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        estimated_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _with_salt(df: DataFrame, salt_by: Sequence[str | Column]) -> DataFrame:
    return df.withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64(*salt_by), F.lit(NUM_SALTS)).cast("short")
    )


def _collect_salts() -> Column:
    return F.collect_set(SALT_COLUMN).alias(SALT_COLUMN)


def _explode_salts(df: DataFrame) -> DataFrame:
    return df.withColumn(SALT_COLUMN, F.explode(SALT_COLUMN))


def join_skewed_groups(
    left: DataFrame, right: DataFrame, key: str, size_column: str
) -> DataFrame:
    """Run a many-to-many join within each group, distributing large groups across tasks.

    Both sides must have the group's ``key`` and ``size_column``. The skew is in the join output, which AQE cannot
    detect, so a large group's right rows are hashed into salt buckets and its left rows are replicated to each.
    """
    num_buckets = F.ceil(F.col(size_column) / ROWS_PER_SALT_BUCKET)
    replicated_left = left.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0).cast("long"), num_buckets - 1))
    )
    salted_right = right.withColumn(
        "_lane", F.pmod(F.xxhash64(*right.columns), num_buckets)
    ).drop(size_column)
    return replicated_left.join(salted_right, [key, "_lane"]).drop("_lane")
