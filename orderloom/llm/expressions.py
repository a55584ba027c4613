"""Column expression helpers for operators that process each document within its own row, in the JVM."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def nested_literal(value: list | dict, schema: str) -> Column:
    """Encode a nested value as a single literal, parsed once during plan optimisation."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), schema)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame that can be read without a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but later filters and projections reuse the result instead of inlining the expression."""
    return df.drop(name).select("*", F.explode(F.array(value)).alias(name))


def rename_conflicting_columns(
    df: DataFrame, *reserved_names: str
) -> tuple[DataFrame, dict[str, str]]:
    """Rename columns that collide with ``reserved_names``. Return the DataFrame and a mapping that restores them."""
    temp_names = {
        name: f"_{uuid.uuid4().hex}"
        for name in df.columns
        if name.lower() in reserved_names
    }
    return df.withColumnsRenamed(temp_names), {
        temp_name: name for name, temp_name in temp_names.items()
    }


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running sums or maxima by stride doubling, as appending in ``aggregate`` is quadratic."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)
