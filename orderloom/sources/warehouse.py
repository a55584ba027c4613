"""Versioned Parquet tables with atomic multi-table commits.

Files are never overwritten or deleted. A job writes its tables to new folders, then commits by adding a small
numbered manifest to ``_versions`` that lists every table's folders. Readers use the latest manifest, so they never
see a partial commit, and a job that fails midway leaves only unreferenced files.

A warehouse supports one writer at a time. If two jobs write concurrently, the second to commit fails.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.operators.sieve import split_by_bloom_filter
from orderloom.schemas import (
    RANGE_COLUMNS_BY_TABLE,
    SCHEMAS,
    STORED_TABLES,
    empty_table,
)
from orderloom.scratch import COMPRESSION, new_scratch_path
from orderloom.session import set_conf_if_missing
from orderloom.sources import ranges
from orderloom.sources.files import Folder, table_path
from orderloom.sources.readers import register_version_in_catalog

# A single task sorts each folder's rows in memory, at about 700 bytes per order.
ROWS_PER_FOLDER = 250_000

_FILES_PER_FOLDER = 8
_OPEN_FILES_PER_TASK = 64

# Merging one changed row costs about as much as copying this many stored rows.
_COPIES_PER_CHANGE = 20


class PartialRewrite(NamedTuple):
    """A subset of a table's ``rows``, and a ``replace`` callback that writes the table with that subset replaced."""

    rows: DataFrame
    replace: Callable[[DataFrame], object]


class Version:
    """A snapshot of the warehouse's tables and each job's progress."""

    def __init__(
        self,
        spark: SparkSession,
        number: int,
        tables: dict[str, dict],
        progress: dict[str, int | str],
    ):
        self.spark = spark
        self.number = number
        self.tables = tables
        self.progress = progress

    def folders(self, table: str, near: DataFrame | None = None) -> list[dict]:
        """Return the folder metadata of ``table`` (see ``ranges``), pruned by the keys in ``near`` if given."""
        folders = self.tables[table]["folders"] if table in self.tables else []
        return folders if near is None else ranges.prune_folders(folders, near)

    def read(
        self,
        table: str,
        schema: StructType | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read ``table``, pruning folders by the keys in ``near`` if given.

        A table that was never written is read as empty if it is in ``STORED_TABLES`` or ``schema`` is given.
        """
        return self._scan(self._schema(table, schema), self.folders(table, near))

    def stored_paths(self) -> dict[str, list[str]]:
        return {
            table: _folder_paths(self.folders(table))
            for table in STORED_TABLES
            if table in self.tables
        }

    def _schema(self, table: str, default: StructType | None = None) -> StructType:
        if table in self.tables:
            return StructType.fromJson(self.tables[table]["schema"])
        if default is None and table not in STORED_TABLES:
            raise KeyError(f"The warehouse has no table {table}.")
        return default or SCHEMAS[table]

    def _scan(self, schema: StructType, folders: list[dict]) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*_folder_paths(folders))
            if folders
            else empty_table(self.spark, schema)
        )


class Publication(Version):
    """A transaction that builds the next version. It reads its own writes; others see them only after commit."""

    def __init__(self, warehouse: "Warehouse"):
        base = warehouse.current()
        super().__init__(base.spark, base.number + 1, base.tables, base.progress)
        self._warehouse = warehouse

    def link(self, table: str, schema: StructType, folders: list[dict]) -> None:
        """Point ``table`` at existing Parquet folders without copying data."""
        self.tables[table] = {"schema": schema.jsonValue(), "folders": folders}

    def replace(
        self,
        table: str,
        df: DataFrame,
        range_columns: Sequence[str] = (),
        estimated_count: int | None = None,
    ) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the written rows. Pass ``estimated_count`` to skip a row count."""
        return self._write(table, df, [], range_columns, estimated_count)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a log table and return the written rows."""
        return self._write(table, df, self.folders(table))

    def revise(
        self,
        table: str,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        incoming_count: int,
        schema: StructType | None = None,
    ) -> None:
        """Apply ``transform``, reading and rewriting only the folders that may contain a key in ``keys_df``.

        ``transform`` may update or delete rows with those keys, and insert about ``incoming_count`` rows. If that
        count is zero, nothing is written. Tables outside ``STORED_TABLES`` are range-partitioned by the first column
        of ``keys_df``.
        """
        partial_rewrite = self.revision(table, keys_df, incoming_count, schema)
        partial_rewrite.replace(transform(partial_rewrite.rows))

    def revision(
        self,
        table: str,
        keys_df: DataFrame,
        incoming_count: int,
        schema: StructType | None = None,
    ) -> PartialRewrite:
        """Prepare a partial rewrite, splitting :meth:`revise` into separate read and write steps.

        The result includes all rows for the keys in ``keys_df``, and may include all rows for some other keys.

        If the matching folders exceed ``rows_per_folder`` in total, their remaining rows bypass any join. Once the
        table is range-partitioned, those rows also skip the shuffle until the folders need file compaction.

        Range partitioning only saves the cost of copying unaffected folders, so a single-folder table is not
        partitioned for a batch that costs more to merge than a full copy. Partitioning is deferred to the first
        smaller batch, or to one that has more rows than the table and therefore dominates the shuffle.
        """
        schema = self._schema(table, schema)
        self.link(table, schema, self.folders(table))
        if not incoming_count:
            return PartialRewrite(self._scan(schema, []), lambda df: None)

        folders = self.folders(table, near=keys_df)
        range_columns = RANGE_COLUMNS_BY_TABLE.get(table, keys_df.columns[:1])
        existing_df, retained_folders, existing_count = self._opened(table, folders)
        is_bulk = (
            len(folders) <= 1
            and not retained_folders
            and incoming_count <= existing_count <= incoming_count * _COPIES_PER_CHANGE
        )
        if (
            existing_count + incoming_count if is_bulk else existing_count
        ) <= self._warehouse.rows_per_folder:
            return PartialRewrite(
                existing_df,
                lambda df: self._write(
                    table,
                    df,
                    retained_folders,
                    range_columns,
                    existing_count + incoming_count,
                ),
            )

        candidate_df, unaffected_df = split_by_bloom_filter(
            existing_df, keys_df, incoming_count
        )
        if is_bulk:
            return PartialRewrite(
                candidate_df,
                lambda df: self._write_unranged(
                    table, unaffected_df.unionByName(df), retained_folders
                ),
            )

        def replace_rows(df: DataFrame) -> None:
            key = range_columns[0]
            is_range_partitioned = all(key in folder["bounds"] for folder in folders)
            if is_range_partitioned and len(
                existing_df.inputFiles()
            ) <= _FILES_PER_FOLDER * len(folders):
                partitioned_df = ranges.partition_by_key_range(
                    df,
                    key,
                    self._folders_for(candidate_df.count() + incoming_count),
                    [],
                )
                combined_df = unaffected_df.unionByName(
                    partitioned_df.drop(ranges.RANGE_COLUMN)
                )
                self._write_unsorted(
                    table,
                    ranges.assign_existing_ranges(
                        combined_df, key, folders, retained_folders
                    ),
                    retained_folders,
                    range_columns,
                )
            else:
                self._write(
                    table,
                    unaffected_df.unionByName(df),
                    retained_folders,
                    range_columns,
                    existing_count + incoming_count,
                )

        return PartialRewrite(candidate_df, replace_rows)

    def rewrite(
        self,
        table: str,
        folders: list[dict],
        transform: Callable[[DataFrame], DataFrame],
        range_columns: Sequence[str],
        incoming_count: int = 0,
    ) -> None:
        """Replace ``folders`` with the result of applying ``transform`` to their rows."""
        existing_df, retained_folders, existing_count = self._opened(table, folders)
        self._write(
            table,
            transform(existing_df),
            retained_folders,
            range_columns,
            existing_count + incoming_count,
        )

    def _opened(
        self, table: str, folders: list[dict]
    ) -> tuple[DataFrame, list[dict], int]:
        """Return a DataFrame over ``folders``, the table's remaining folders, and that DataFrame's row count."""
        existing_df = self._scan(self._schema(table), folders)
        replaced_paths = set(_folder_paths(folders))
        retained_folders = [
            folder
            for folder in self.folders(table)
            if folder["path"] not in replaced_paths
        ]
        row_counts = [folder.get("rows") for folder in folders]
        return (
            existing_df,
            retained_folders,
            existing_df.count() if None in row_counts else sum(row_counts),
        )

    def _folders_for(self, row_count: int) -> int:
        return row_count // self._warehouse.rows_per_folder + 1

    def _write(
        self,
        table: str,
        df: DataFrame,
        retained_folders: list[dict],
        range_columns: Sequence[str] = (),
        estimated_count: int | None = None,
    ) -> DataFrame:
        if not (range_columns := RANGE_COLUMNS_BY_TABLE.get(table, range_columns)):
            return self._write_unranged(table, df, retained_folders)
        partitioned_df = ranges.partition_by_key_range(
            df,
            range_columns[0],
            self._folders_for(estimated_count or df.count()),
            retained_folders,
        )
        new_folders = self._write_ranges(table, partitioned_df, range_columns)
        self.link(table, df.schema, retained_folders + new_folders)
        return self._scan(df.schema, new_folders)

    def _write_unranged(
        self, table: str, df: DataFrame, retained_folders: list[dict]
    ) -> DataFrame:
        new_folders = [
            _unbounded_folder(self._warehouse.write_folder(table, self.number, df))
        ]
        self.link(table, df.schema, retained_folders + new_folders)
        return self._scan(df.schema, new_folders)

    def _write_unsorted(
        self,
        table: str,
        df: DataFrame,
        retained_folders: list[dict],
        range_columns: Sequence[str],
    ) -> None:
        """Write ``df`` to its assigned ranges without a shuffle, then split folders over twice the target size."""
        # Without concurrent output writers, each task would first sort its entire input by range.
        set_conf_if_missing(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES_PER_TASK
        )
        new_folders = self._write_ranges(table, df, range_columns)
        self.link(
            table, df.drop(ranges.RANGE_COLUMN).schema, retained_folders + new_folders
        )
        if oversized_folders := [
            folder
            for folder in new_folders
            if folder["rows"] > 2 * self._warehouse.rows_per_folder
        ]:
            self.rewrite(
                table, oversized_folders, lambda existing_df: existing_df, range_columns
            )

    def _write_ranges(
        self, table: str, df: DataFrame, range_columns: Sequence[str]
    ) -> list[dict]:
        base_path = self._warehouse.write_folder(table, self.number, df)
        return ranges.collect_folder_stats(
            self._scan(df.schema, [_unbounded_folder(base_path)]),
            base_path,
            range_columns,
        )


class Warehouse:
    """The versioned tables under ``root``. Merge targets are split into folders of about ``rows_per_folder`` rows."""

    def __init__(
        self, spark: SparkSession, root: str, rows_per_folder: int = ROWS_PER_FOLDER
    ):
        self.spark = spark
        self.root = Folder(spark, str(root)).location
        self.rows_per_folder = rows_per_folder
        self._versions = Folder(spark, f"{self.root}/_versions")
        self._databases = Folder(spark, f"{self.root}/_shown_in")

    def current(self) -> Version:
        """Return the latest committed version, which remains readable and unchanged after later commits."""
        if not (manifest_names := self._versions.names()):
            return Version(self.spark, number=0, tables={}, progress={})
        return Version(
            self.spark, **json.loads(self._versions.read_text(manifest_names[-1]))
        )

    def read(self, table: str) -> DataFrame:
        return self.current().read(table)

    @contextmanager
    def publication(self) -> Iterator[Publication]:
        """Open a transaction for the next version. If the block succeeds, commit it and sync registered databases."""
        txn = Publication(self)
        previous_paths = txn.stored_paths()
        yield txn
        manifest = {
            "number": txn.number,
            "tables": txn.tables,
            "progress": txn.progress,
        }
        self._versions.write_new(f"{txn.number:012d}.json", json.dumps(manifest))
        for database in (
            self._databases.names() if txn.stored_paths() != previous_paths else []
        ):
            self.show_in(database)

    def show_in(self, database: str) -> None:
        """Register the current version in a Spark SQL ``database`` and keep it in sync with later commits."""
        if not self._databases.holds(database):
            self._databases.write_new(database, "")
        version = self.current()
        register_version_in_catalog(
            self.spark, database, self.root, version.number, version.stored_paths()
        )

    def write_folder(self, table: str, version: int, df: DataFrame) -> str:
        """Write ``df`` to a new, uncommitted folder of ``table`` and return its path."""
        folder = f"{self.root}/{table}/{version:012d}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*{ranges.RANGE_COLUMN} & set(df.columns)).parquet(
            folder, compression=COMPRESSION
        )
        return folder

    def start_from(self, data_dir: str, *tables: str) -> None:
        """Bootstrap any of ``tables`` that are missing from the warehouse from ``data_dir``.

        Source files are referenced in place until the first merge. The first small merge triggers a one-time
        range partitioning of the table.
        """
        existing_tables = self.current().tables
        sources = {
            table: Folder(self.spark, table_path(data_dir, table)) for table in tables
        }
        tables_to_link = [
            table
            for table, source in sources.items()
            if table not in existing_tables and source.exists()
        ]
        if tables_to_link:
            with self.publication() as txn:
                for table in tables_to_link:
                    txn.link(
                        table,
                        SCHEMAS[table],
                        [_unbounded_folder(sources[table].location)],
                    )


def _unbounded_folder(path: str) -> dict:
    return {"path": path, "bounds": {}}


def _folder_paths(folders: list[dict]) -> list[str]:
    return [folder["path"] for folder in folders]


def open_warehouse(
    spark: SparkSession, root: str | None, data_dir: str, *tables: str
) -> Warehouse:
    """Open the warehouse at ``root`` or a new scratch path, bootstrapping missing ``tables`` from ``data_dir``."""
    warehouse = Warehouse(spark, root or new_scratch_path(spark, "warehouse"))
    warehouse.start_from(data_dir, *tables)
    return warehouse
