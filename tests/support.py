"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.schemas import SCHEMAS
from orderloom.sources.files import table_path

CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Data(str):
    """A data folder path with helpers to read its tables as dictionaries or query them with DuckDB."""

    @classmethod
    def write(cls, folder, **tables: list[dict]) -> "Data":
        """Write all tables to ``folder`` as Parquet. Omitted tables are empty and omitted columns are null."""
        folder.mkdir(parents=True, exist_ok=True)
        for table_name in SCHEMAS:
            pq.write_table(
                create_arrow_table(table_name, tables.get(table_name, [])),
                table_path(folder, table_name),
            )
        return cls(folder)

    @cache
    def rows(self, table_name: str) -> list[dict]:
        return pq.read_table(table_path(self, table_name)).to_pylist()

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect() as connection:
            for table_name in SCHEMAS:
                connection.sql(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{table_path(self, table_name)}'"
                )
            return connection.sql(query).to_arrow_table().to_pylist()


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def create_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of ``table_name``."""
    return spark.createDataFrame(
        create_arrow_table(table_name, list(rows)), SCHEMAS[table_name]
    )


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_uuid(number: int) -> str:
    return f"aaaaaaaa-0000-4000-8000-{number:012x}"


def collect_rows(result: DataFrame | Iterable[dict]) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_by_key(
    result: DataFrame | Iterable[dict], key_column: str, *value_columns: str
) -> dict:
    """Collect rows into a dictionary keyed by ``key_column``, which must be unique.

    Each entry is a single value for one value column, a tuple for several, or the whole row if none is given.
    """

    def get_value(row: dict):
        return (
            row[value_columns[0]]
            if len(value_columns) == 1
            else tuple(row[name] for name in value_columns) or row
        )

    rows = collect_rows(result)
    by_key = {row[key_column]: get_value(row) for row in rows}
    assert len(by_key) == len(rows), f"{key_column} repeats"
    return by_key


def assert_rows_equal(
    actual: DataFrame | Iterable[dict],
    expected: DataFrame | Iterable[dict],
    ignore: Iterable[str] = (),
):
    """Assert that both inputs contain the same rows in any order, allowing for floating-point rounding."""

    def split_row(row: dict) -> tuple[str, list[float]]:
        values = {name: row[name] for name in sorted(row) if name not in ignore}
        exact = {
            name: _normalize_value(value)
            for name, value in values.items()
            if not isinstance(value, float)
        }
        return repr(exact), [
            value for value in values.values() if isinstance(value, float)
        ]

    actual_rows, expected_rows = (
        sorted(map(split_row, collect_rows(rows))) for rows in (actual, expected)
    )
    actual_exact, expected_exact = (
        [exact for exact, _ in rows] for rows in (actual_rows, expected_rows)
    )
    if actual_exact != expected_exact:
        raise AssertionError(
            f"{len(actual_rows)} rows for {len(expected_rows)}\n"
            f"unexpected: {sorted(set(actual_exact) - set(expected_exact))[:2]}\n"
            f"missing: {sorted(set(expected_exact) - set(actual_exact))[:2]}"
        )
    for (row, actual_doubles), (_, expected_doubles) in zip(actual_rows, expected_rows):
        for actual_value, expected_value in zip(
            actual_doubles, expected_doubles, strict=True
        ):
            assert math.isclose(
                actual_value, expected_value, rel_tol=1e-10, abs_tol=1e-14
            ), f"{actual_value} for {expected_value} in {row}"


def _normalize_value(value):
    return value.astimezone(UTC).isoformat() if isinstance(value, datetime) else value


def assert_merged(
    actual: DataFrame | list[dict], expected: list[dict], existing_rows: list[dict]
):
    """Assert that a merged table matches ``expected``, in which inserted rows have no ID yet.

    Generated IDs must be unique and greater than every existing ID.
    """
    rows = collect_rows(actual)
    existing_ids = {row["id"] for row in existing_rows}
    new_ids = [row["id"] for row in rows if row["id"] not in existing_ids]
    assert len(set(new_ids)) == len(new_ids)
    assert min(new_ids, default=math.inf) > max(existing_ids, default=0)

    def mask_new_ids(table_rows: list[dict]) -> list[dict]:
        return [
            row if row["id"] in existing_ids else {**row, "id": None}
            for row in table_rows
        ]

    assert_rows_equal(mask_new_ids(rows), mask_new_ids(expected))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(plan) -> int:
        node_name = plan.nodeName()
        if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
            return sum_shuffle_records(
                plan.executedPlan() if node_name == "AdaptiveSparkPlan" else plan.plan()
            )
        node_records = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if node_name == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_records(execution.executedPlan())


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
