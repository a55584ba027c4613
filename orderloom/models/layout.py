"""Deterministic partitioning for reproducible training of seeded models."""

from pyspark.sql import DataFrame

from orderloom.scratch import checkpoint

MIN_PARTITIONS = 4
ROWS_PER_PARTITION = 50_000


def in_fixed_layout(rows: DataFrame, key: str) -> DataFrame:
    """Deterministically partition and sort ``rows`` by their unique ``key``, and checkpoint the result.

    Seeded sampling depends on row position. Under adaptive query execution, positions would vary with the
    cluster and the input size, including rows that were filtered out.
    """
    rows = checkpoint(rows)
    num_partitions = MIN_PARTITIONS + rows.count() // ROWS_PER_PARTITION
    return checkpoint(rows.repartition(num_partitions, key).sortWithinPartitions(key))
