"""Tests for publishing to the warehouse, the catalog and the relational database mirror."""

import uuid
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from orderloom import scratch
from orderloom.analytics import reports
from orderloom.analytics.totals import totals_by_sync_day
from orderloom.operators.orders import ORDER_POLICY, build_record_changes
from orderloom.plans.sql import load_sql
from orderloom.schemas import CAPTURES, RECORDS, STORED_TABLES
from orderloom.sources.files import table_path
from orderloom.sources.tables import MissingColumnsError, read_table
from orderloom.sources.warehouse import Warehouse
from tests.support import create_arrow_table, assert_rows_equal


def test_feed_with_missing_column_is_rejected(spark, tmp_path):
    pq.write_table(
        create_arrow_table(CAPTURES, []).drop_columns("html"),
        table_path(tmp_path, CAPTURES),
    )
    with pytest.raises(MissingColumnsError, match="html"):
        read_table(spark, tmp_path, CAPTURES)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope():
        scoped_files = [
            Path(urlparse(file).path)
            for file in scratch.materialize(spark.range(1)).inputFiles()
        ]
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in scoped_files
        )
    assert not any(file.exists() for file in scoped_files)
    assert unscoped_df.count() == 1


def test_publication_is_atomic(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with warehouse.publication() as txn:
        txn.replace("numbers", spark.range(1))
    first_snapshot = warehouse.current()

    with pytest.raises(ZeroDivisionError), warehouse.publication() as txn:
        txn.replace("numbers", spark.range(5))
        raise ZeroDivisionError
    assert warehouse.read("numbers").count() == 1

    with warehouse.publication() as txn:
        txn.append("numbers", spark.range(2))
    assert (
        first_snapshot.read("numbers").count(),
        warehouse.read("numbers").count(),
    ) == (1, 3)


def test_second_concurrent_commit_fails(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(FileExistsError), warehouse.publication() as slow_txn:
        slow_txn.replace("numbers", spark.range(5))
        with warehouse.publication() as fast_txn:
            fast_txn.replace("numbers", spark.range(2))
    assert warehouse.read("numbers").count() == 2


def test_order_overview_and_control_totals_match_sql(spark, data):
    tables = {table: read_table(spark, data, table) for table in STORED_TABLES}
    assert_rows_equal(
        reports.order_overview(*tables.values()), data.sql(load_sql("order_overview"))
    )
    assert_rows_equal(
        totals_by_sync_day(tables), data.sql(load_sql("totals_by_sync_day"))
    )


@pytest.fixture
def tables(spark, data_folder):
    return {
        table: read_table(spark, data_folder("awkward1"), table)
        for table in STORED_TABLES
    }
