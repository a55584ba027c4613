"""Tests for the merge rules on small tables. All contacts are synthetic."""

from datetime import date
from decimal import Decimal

from orderloom.operators import orders
from orderloom.operators.merge import (
    Upsert,
    compact_changes,
    collapse_changes,
    collapse_compacted_changes,
    explode_compacted_changes,
)
from orderloom.schemas import ORDER_SIGHTINGS, ORDERS, RECORDS
from orderloom.scratch import materialize
from orderloom.sources.tables import read_tables
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    collect_by_key,
    collect_rows,
    count_shuffled_rows,
)

EARLIER = at("2026-05-01 08:00")
LATER = at("2026-05-02 08:00")


def create_sequenced_df(spark, table, *rows):
    defaults = {"run_id": 1, "item_pos": 1, "received_at": LATER, "seen_at": LATER}
    return create_df(
        spark, table, ({**defaults, "seq": seq, **row} for seq, row in enumerate(rows))
    )


def upsert_orders(target_df, changes_df):
    return Upsert.of(changes_df, orders.ORDER_POLICY).apply(target_df)


def test_update_overwrites_with_null_but_preserves_uuid_and_store(spark):
    existing_order = {
        "id": 9,
        "order_id": "1",
        "order_uuid": "u",
        "store_name": "A",
        "gross_sales": Decimal(10),
    }
    records_df = create_sequenced_df(
        spark, RECORDS, {"order_id": "1", "status": "Complete", "store_name": "B"}
    )
    result_df = upsert_orders(
        create_df(spark, ORDERS, [existing_order]),
        orders.build_record_changes(records_df),
    )
    columns = ("order_uuid", "store_name", "status", "gross_sales", "synced_at")
    assert collect_by_key(result_df, "id", *columns) == {
        9: ("u", "A", "Complete", None, LATER)
    }


def test_stub_order_date_stays_null_unless_record_arrives_in_same_run(spark):
    order_date = date(2026, 5, 1)
    dated_records = [
        {"run_id": 2, "order_id": order_id, "order_date": order_date}
        for order_id in ("early", "same")
    ]
    records_df = create_sequenced_df(spark, RECORDS, *dated_records)
    sightings_df = create_sequenced_df(
        spark,
        ORDER_SIGHTINGS,
        {"run_id": 1, "order_id": "early", "order_uuid": "u1"},
        {"run_id": 2, "order_id": "same", "order_uuid": "u2", "seen_at": EARLIER},
        {"run_id": 2, "order_id": "stored", "order_uuid": "u3"},
        {"run_id": 2, "order_id": "keyless", "order_uuid": ""},
    )
    target_df = create_df(
        spark,
        ORDERS,
        [
            {
                "id": 1,
                "order_id": "stored",
                "order_date": order_date,
                "synced_at": EARLIER,
            }
        ],
    )
    result_df = upsert_orders(
        target_df,
        orders.build_record_changes(records_df).union(
            orders.build_key_changes(sightings_df)
        ),
    )
    assert collect_by_key(
        result_df, "order_id", "order_uuid", "order_date", "synced_at"
    ) == {
        "early": ("u1", None, LATER),
        "same": ("u2", order_date, LATER),
        "stored": ("u3", order_date, EARLIER),
    }


def test_upsert_is_idempotent_and_ids_are_independent_of_partitioning(
    cluster_like, data_folder
):
    target_df, records_df = read_tables(
        cluster_like, data_folder("awkward1"), ORDERS, RECORDS
    )
    merged_rows = collect_rows(
        upsert_orders(target_df, orders.build_record_changes(records_df))
    )
    assert_rows_equal(
        upsert_orders(
            target_df.repartition(3),
            orders.build_record_changes(records_df.repartition(5)),
        ),
        merged_rows,
    )
    assert_rows_equal(
        upsert_orders(
            create_df(cluster_like, ORDERS, merged_rows),
            orders.build_record_changes(records_df),
        ),
        merged_rows,
    )


def test_empty_batch_is_noop(spark, data_folder):
    target_df, records_df = read_tables(spark, data_folder("awkward1"), ORDERS, RECORDS)
    assert_rows_equal(
        upsert_orders(target_df, orders.build_record_changes(records_df.limit(0))),
        target_df,
    )


def test_compacted_changes_collapse_to_same_result_without_shuffle(
    cluster_like, data_folder
):
    records_df, sightings_df = read_tables(
        cluster_like, data_folder("awkward1"), RECORDS, ORDER_SIGHTINGS
    )
    changes_df = materialize(
        orders.build_record_changes(records_df).union(
            orders.build_key_changes(sightings_df)
        )
    )
    policy = orders.ORDER_POLICY
    state_df = changes_df.limit(0)
    for bucket in (2, 0, 1, 0):
        combined_df = state_df.unionByName(
            changes_df.filter(f"pmod(xxhash64(position), 3) = {bucket}")
        )
        compacted_df = materialize(compact_changes(combined_df, policy))
        state_df = explode_compacted_changes(compacted_df, policy)
    assert count_shuffled_rows(collapse_compacted_changes(compacted_df, policy)) == 0
    assert_rows_equal(
        collapse_compacted_changes(compacted_df, policy),
        collapse_changes(changes_df, policy),
    )


def test_compaction_keeps_insert_only_columns_on_first_change_only(spark):
    records = [{"order_id": "1", "store_name": name, "status": name} for name in "ABCD"]
    records[1]["order_uuid"] = "u"
    records_df = create_sequenced_df(
        spark,
        RECORDS,
        *records,
        {"order_id": "2", "store_name": "E", "status": "E", "order_uuid": "v"},
    )
    compacted_df = compact_changes(
        orders.build_record_changes(records_df), orders.ORDER_POLICY
    )
    result_df = explode_compacted_changes(
        materialize(compacted_df), orders.ORDER_POLICY
    ).select("status", "store_name", "order_uuid")
    assert sorted(result_df.collect()) == [
        ("A", "A", None),
        ("B", None, "u"),
        ("D", None, None),
        ("E", "E", "v"),
    ]
