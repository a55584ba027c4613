"""Register a warehouse version in a Spark SQL database. Only metadata changes; no data is read or written."""

import os

from pyspark.sql import SparkSession

from orderloom.analytics.reports import build_view_definitions
from orderloom.schemas import SCHEMAS, STORED_TABLES
from orderloom.sources.files import Folder


def versioned_table_name(database: str, table: str, version: int) -> str:
    """Return the catalog name of ``table`` pinned to ``version``, which later commits do not affect."""
    return f"{database}_versions.{table}_{version}"


def register_version_in_catalog(
    spark: SparkSession,
    database: str,
    root: str,
    version: int,
    paths: dict[str, list[str]],
) -> None:
    """Point the views and tables in ``database`` at the stored tables' ``paths`` for ``version``.

    The catalog updates only one object per statement, so each view is defined over version-pinned tables and
    switches versions atomically. A table missing from ``paths`` is left unchanged, or created empty.
    """
    for name in (database, f"{database}_versions"):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_literal(f'{root}/_catalog/{name}')}"
        )
    empty_folder = Folder(spark, f"{root}/_catalog/empty")
    empty_folder.create()

    def register_table(name: str, table: str) -> str:
        schema_ddl = SCHEMAS[table].toDDL()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet LOCATION {_quote_sql_literal(empty_folder.location)}"
        )
        if table in paths:
            spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_sql_literal(_build_glob_pattern(paths[table] or [empty_folder.location]))}"
            )
        return name

    source_tables = {
        table: register_table(
            (
                versioned_table_name(database, table, version)
                if table in paths
                else f"{database}.{table}"
            ),
            table,
        )
        for table in STORED_TABLES
    }
    for view, query in build_view_definitions(source_tables).items():
        # CREATE OR REPLACE would drop the view first, so a concurrent reader could find it missing.
        command = (
            "ALTER" if spark.catalog.tableExists(f"{database}.{view}") else "CREATE"
        )
        spark.sql(f"{command} VIEW {database}.{view} AS {query}")
    for table in paths:
        register_table(f"{database}.{table}", table)


def _build_glob_pattern(paths: list[str]) -> str:
    """Combine ``paths`` into a Hadoop glob, since a table can have only one location."""
    if len(paths) == 1:
        return paths[0]
    parent = os.path.commonprefix(paths).rpartition("/")[0]
    return f"{parent}/{{{','.join(path[len(parent) + 1 :] for path in paths)}}}"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
