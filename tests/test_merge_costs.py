"""Test that a merge shuffles only the rows its batch affects, regardless of table size or key distribution."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from orderloom.analytics import reports
from orderloom.operators import arrivals
from orderloom.operators.items import clean_items
from orderloom.operators.merge import Upsert
from orderloom.operators.orders import ORDER_POLICY, build_key_changes
from orderloom.operators.sieve import split_by_bloom_filter
from orderloom.plans.ingest import write_lines
from orderloom.plans.merges import upsert_order_keys
from orderloom.schemas import ITEM_SIGHTINGS, LINES, ORDER_SIGHTINGS, ORDERS
from orderloom.scratch import materialize
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import ingest, merges
from tests.support import (
    Data,
    assert_rows_equal,
    create_df,
    collect_by_key,
    count_shuffled_rows,
    spark_settings,
    make_uuid,
)
from tests.test_streaming import StreamingEnvironment

NUM_STORED_ORDERS = 3_000
SPARSE_ORDER_NUMBERS = range(0, NUM_STORED_ORDERS + 1, 300)
DENSE_ORDER_NUMBERS = range(0, NUM_STORED_ORDERS + 1, 15)


def make_order_key(number: int) -> dict:
    return {"order_id": f"{number:04}", "order_uuid": make_uuid(number)}


def make_order(number: int, amount: int, **overrides) -> dict:
    defaults = {
        "status": "Complete",
        "order_date": date.fromordinal(700_000 + number),
        "gross_sales": Decimal(amount),
    }
    return {**make_order_key(number), **defaults, **overrides}


def make_product_name(number: int) -> str:
    return f"Tea {number % 11}"


def make_line_items(
    run_id: int, order_numbers: range = SPARSE_ORDER_NUMBERS
) -> list[dict]:
    common_fields = {
        "run_id": run_id,
        "item_pos": 1,
        "brand_text": f"Brand {run_id}",
        "total_text": str(run_id),
    }
    return [
        {
            "seq": number,
            **make_order_key(number),
            "name_text": make_product_name(number),
            **common_fields,
        }
        for number in order_numbers
    ]


@pytest.fixture
def new_site(spark, tmp_path):
    """Environment with unpartitioned seed orders and order lines, each large enough to fill several folders."""
    orders = [make_order(number, 1, id=number) for number in range(NUM_STORED_ORDERS)]
    line_defaults = {"qty": 1, "item_total": Decimal(1)}
    lines = [
        {
            "id": number,
            **make_order_key(number),
            "product_name": make_product_name(number),
            **line_defaults,
        }
        for number in range(NUM_STORED_ORDERS)
    ]
    env = StreamingEnvironment(
        spark,
        Data.write(tmp_path / "data", order_facts=orders, order_lines=lines),
        tmp_path,
    )
    env.warehouse.rows_per_folder = 1_000
    return env


@pytest.fixture
def site(new_site):
    """Environment with orders and order lines each partitioned across several folders."""
    with new_site.warehouse.publication() as txn:
        for table in (ORDERS, LINES):
            txn.replace(table, txn.read(table))
    return new_site


def test_bloom_filter_split_has_no_false_negatives_and_preserves_rows(spark):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS number", "string(nullif(id % 3, 0)) AS name"
    )
    keys_df = df.filter("coalesce(number, 0) % 5 = 0").withColumn(
        "number", F.col("number").cast("int")
    )
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, 4_000)
    assert_rows_equal(candidates_df.union(unmatched_df), df)
    assert keys_df.subtract(candidates_df).isEmpty()
    assert candidates_df.count() < 4_500


def test_item_batch_does_not_shuffle_stored_lines_or_aggregates(site, rows_shuffled_by):
    site.land(item_sightings=make_line_items(2))
    site.run(merges.stream_items)
    site.land(item_sightings=make_line_items(3))
    # The stored orders are shuffled once to look up order dates.
    assert (
        rows_shuffled_by(partial(site.run, merges.stream_items)) - NUM_STORED_ORDERS
        < NUM_STORED_ORDERS / 3
    )
    read_table = site.warehouse.read
    assert read_table(LINES).filter("brand = 'Brand 3'").count() == len(
        SPARSE_ORDER_NUMBERS
    )
    assert_rows_equal(
        read_table("product_sales"),
        reports.product_sales(read_table(LINES), read_table(ORDERS)),
    )


def test_incremental_write_does_not_shuffle_stored_lines(spark, site, rows_shuffled_by):
    items_df = clean_items(create_df(spark, ITEM_SIGHTINGS, make_line_items(2)))
    with site.warehouse.publication() as txn:
        assert (
            rows_shuffled_by(partial(write_lines, txn, items_df))
            < NUM_STORED_ORDERS / 10
        )
    expected_totals = {
        make_uuid(number): 2 if number in SPARSE_ORDER_NUMBERS else 1
        for number in range(NUM_STORED_ORDERS + 1)
    }
    assert (
        collect_by_key(site.warehouse.read(LINES), "order_uuid", "item_total")
        == expected_totals
    )


def test_daily_summary_updates_without_rejoining_stored_orders(site, rows_shuffled_by):
    start_stream = partial(merges.stream_orders, keep_summary=True)
    site.land(order_records=[make_order(1, 2, run_id=1, seq=1)])
    site.run(start_stream)
    site.land(
        order_records=[
            make_order(number, 3, run_id=2, seq=number)
            for number in SPARSE_ORDER_NUMBERS
        ]
    )
    assert rows_shuffled_by(partial(site.run, start_stream)) < 1.2 * NUM_STORED_ORDERS
    assert_rows_equal(
        site.warehouse.read("daily_summary"),
        reports.daily_summary(site.warehouse.read(ORDERS)),
    )


def test_record_batch_does_not_shuffle_stored_orders(site, rows_shuffled_by):
    site.land(
        order_records=[
            make_order(number, 2, run_id=1, seq=number)
            for number in SPARSE_ORDER_NUMBERS
        ]
    )
    assert (
        rows_shuffled_by(partial(site.run, merges.stream_orders))
        < NUM_STORED_ORDERS / 10
    )
    expected_sales = {
        make_uuid(number): 2 if number in SPARSE_ORDER_NUMBERS else 1
        for number in range(NUM_STORED_ORDERS + 1)
    }
    assert (
        collect_by_key(site.warehouse.read(ORDERS), "order_uuid", "gross_sales")
        == expected_sales
    )


def test_default_partition_size_limits_rows_sorted_per_task(spark, tmp_path):
    with Warehouse(spark, tmp_path).publication() as txn:
        txn.replace("numbers", spark.range(600_000), ["id"])
    row_counts = [folder["rows"] for folder in txn.folders("numbers")]
    assert sum(row_counts) == 600_000 and max(row_counts) < 300_000


def test_table_is_range_partitioned_for_small_batches_only(
    spark, new_site, rows_shuffled_by
):
    large_batch_df, small_batch_df = (
        clean_items(create_df(spark, ITEM_SIGHTINGS, items))
        for items in (make_line_items(2, DENSE_ORDER_NUMBERS), make_line_items(3))
    )
    with new_site.warehouse.publication() as txn:
        assert (
            rows_shuffled_by(partial(write_lines, txn, large_batch_df))
            < NUM_STORED_ORDERS
        )
    with new_site.warehouse.publication() as txn:
        write_lines(txn, small_batch_df)
    assert len(txn.folders(LINES)) > 1
    totals = (
        dict.fromkeys(range(NUM_STORED_ORDERS), 1)
        | dict.fromkeys(DENSE_ORDER_NUMBERS, 2)
        | dict.fromkeys(SPARSE_ORDER_NUMBERS, 3)
    )
    expected = [
        {"order_uuid": make_uuid(number), "item_total": Decimal(f"{total}.00")}
        for number, total in totals.items()
    ]
    assert_rows_equal(txn.read(LINES).select("order_uuid", "item_total"), expected)


def test_large_run_batch_does_not_shuffle_seed_orders(new_site, rows_shuffled_by):
    new_site.land(
        order_records=[
            make_order(number, 2, run_id=1, seq=number)
            for number in DENSE_ORDER_NUMBERS
        ]
    )
    start_stream = partial(ingest.stream_runs, settings_dir=new_site.data)
    assert rows_shuffled_by(partial(new_site.run, start_stream)) < NUM_STORED_ORDERS
    expected_sales = {
        make_uuid(number): 2 if number in DENSE_ORDER_NUMBERS else 1
        for number in range(NUM_STORED_ORDERS + 1)
    }
    assert (
        collect_by_key(new_site.warehouse.read(ORDERS), "order_uuid", "gross_sales")
        == expected_sales
    )


def test_daily_summary_shuffles_only_changed_days(site, rows_shuffled_by):
    with site.warehouse.publication() as txn:
        txn.replace(
            merges.DAILY_SUMMARY,
            reports.daily_summary(txn.read(ORDERS)),
            reports.STORE_DAY_KEYS[:1],
        )
    records = [
        make_order(number, 3, run_id=2, seq=number) for number in SPARSE_ORDER_NUMBERS
    ]
    site.land(
        order_records=[*records, make_order(1, 3, run_id=2, seq=1, status="Cancelled")]
    )
    assert (
        rows_shuffled_by(partial(site.run, merges.stream_orders))
        < NUM_STORED_ORDERS / 5
    )
    assert_rows_equal(
        site.warehouse.read(merges.DAILY_SUMMARY),
        reports.daily_summary(site.warehouse.read(ORDERS)),
    )


def test_bulk_uuid_upsert_does_not_shuffle_unmatched_orders(
    spark, new_site, rows_shuffled_by
):
    sightings = [
        {
            **make_order_key(number),
            "order_uuid": f"new {number}",
            "run_id": 1,
            "seq": number,
        }
        for number in DENSE_ORDER_NUMBERS
    ]
    upsert = Upsert.of(
        build_key_changes(create_df(spark, ORDER_SIGHTINGS, sightings)), ORDER_POLICY
    )
    target_df = new_site.warehouse.read(ORDERS)
    with new_site.warehouse.publication() as txn:
        assert rows_shuffled_by(partial(upsert.write, txn)) < NUM_STORED_ORDERS / 2
    assert_rows_equal(txn.read(ORDERS), upsert.apply(target_df))


def test_filter_affected_runs_does_not_shuffle_records(cluster_like):
    records_df = materialize(
        cluster_like.range(50_000).selectExpr(
            "nullif(id % 10, 0) AS run_id", "xxhash64(id) AS seq"
        )
    )
    arrivals_df = arrivals.get_feed_arrivals(
        records_df.filter("run_id > 1"), arrivals.RECORDS, F.col("seq")
    )
    new_arrivals_df = materialize(
        arrivals_df.withColumn("is_late", F.col("run_id") == 2)
    )
    with spark_settings(cluster_like, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        affected_df = arrivals.filter_affected_runs(
            records_df, new_arrivals_df, arrivals.RECORDS
        )
        assert count_shuffled_rows(affected_df) == 0
    assert_rows_equal(affected_df, records_df.filter("run_id > 2"))


def test_order_key_upsert_prunes_null_columns_before_sorting(
    spark, tmp_path, monkeypatch
):
    existing_orders = [make_order(number, 1, id=number) for number in range(4)]
    sightings = [
        {
            **make_order_key(2 + seq % 4),
            "order_uuid": f"new {seq}",
            "run_id": 1,
            "seq": seq,
        }
        for seq in range(8)
    ]
    data = Data.write(
        tmp_path / "data", order_facts=existing_orders, order_sightings=sightings
    )
    full_schema_upsert = Upsert.of(
        build_key_changes(create_df(spark, ORDER_SIGHTINGS, sightings)), ORDER_POLICY
    )
    expected_df = full_schema_upsert.apply(create_df(spark, ORDERS, existing_orders))
    original_sort = type(expected_df).sortWithinPartitions
    columns_per_sort = []

    def sort_spy(df, *sort_keys):
        columns_per_sort.append(set(df.columns))
        return original_sort(df, *sort_keys)

    monkeypatch.setattr(type(expected_df), "sortWithinPartitions", sort_spy)
    assert_rows_equal(upsert_order_keys(spark, data), expected_df)
    [change_columns] = [
        columns for columns in columns_per_sort if "position" in columns
    ]
    assert change_columns & set(expected_df.columns) == {
        "order_id",
        "order_uuid",
        "synced_at",
    }
