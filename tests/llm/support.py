"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Hashable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.sources.files import table_path

_SYLLABLES = "an be con de el fa gi ho in ju ka lo me nor ous pa qui re sto tu ver wi é ñ".split()


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def sentences(lines: int, seed: int) -> str:
    return "\n".join(
        f"{generate_text(8 + (seed + line) % 20, 1000 * seed + line).capitalize()}."
        for line in range(lines)
    )


# Covers nulls, blank text, unusual characters, very long texts and words, a duplicate ID and a duplicate row.
EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "One"),
    (
        -5,
        "naïve\xa0İSTANBUL 😀 \x00 \N{BYTE ORDER MARK} 日本語のテキスト\N{LINE SEPARATOR}x\x1cy",
    ),
    (-6, generate_text(60_000, seed=-6)),
    (-7, "x" * 150_000),
    (None, generate_text(50, seed=-8)),
    (None, None),
    (-9, generate_text(50, seed=-9)),
    (-9, generate_text(50, seed=-10)),
    (2**63 - 1, generate_text(50, seed=-11)),
    (2**63 - 1, generate_text(50, seed=-11)),
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(arrow_table, struct).coalesce(2)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus ``extra_columns`` set to the literal "extra"."""
    return with_extra_columns(
        table(spark, "doc_id long, text string", rows), *extra_columns
    )


def with_extra_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def run_duckdb_query(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def compute_component_ids(
    ids: list[Hashable], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum non-null ID in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for row in components[dst]:
                components[row] = components[src]
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def merge_spans(positions: set[int]) -> list[dict]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
