"""Edge-case tests for parsing individual values. The malformed numbers and documents are synthetic."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from orderloom.functions import displayed
from orderloom.functions.dates import month_day_year
from orderloom.operators import orders, runs
from orderloom.plans import merges
from orderloom.schemas import RECORDS, RUNS
from orderloom.sources.warehouse import Warehouse
from tests.brute_force.tables import parse_exact_json, is_json
from tests.support import Data, at, create_df, collect_by_key, collect_rows


def assert_parses(spark, parser, cases: dict):
    texts_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        collect_by_key(
            texts_df.withColumn("value", parser(F.col("text"))), "text", "value"
        )
        == cases
    )


def test_money(spark):
    valid_amounts = {
        "$1,234.50": "1234.50",
        "\xa0$8\n": "8",
        "-$5.005": "-5.01",
        "12,50": "1250",
        "2.5e1": "25",
        "5.": "5",
    }
    valid_amounts |= {
        "+.75": "0.75",
        "99999999.994": "99999999.99",
        "0." + "0" * 50 + "5e50": "0.5",
        "0" * 60 + "1": "1",
    }
    parsed_as_zero = [
        None,
        "",
        "free",
        "(5.00)",
        "$5 ea",
        "NaN",
        "Infinity",
        "1_000",
        "5d",
        ".",
        "0e999",
        "1e-99999999999",
    ]
    parsed_as_zero += ["1e-2147483647", "0e2147483647", "0.004"]
    valid_amounts |= {"0.005": "0.01", "1" + "0" * 20_000 + "e-20000": "1"}
    out_of_range = [
        "99999999.995",
        "-100000000",
        "1e99999999999",
        "1e2147483647",
        "-12.5e2147483646",
        "1e999999999",
    ]
    cases = {text: Decimal(value) for text, value in valid_amounts.items()}
    assert_parses(
        spark,
        displayed.money,
        cases | dict.fromkeys(parsed_as_zero, 0) | dict.fromkeys(out_of_range),
    )


def test_quantity(spark):
    defaulted_inputs = [
        None,
        "",
        "0",
        "-00",
        "2.0",
        "x2",
        "1,200",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ]
    cases = {
        "\xa0+03 ": 3,
        "-2": -2,
        "10": 10,
        "-2147483648": -(2**31),
        "2147483648": None,
        "9" * 40: None,
    }
    assert_parses(spark, displayed.quantity, cases | dict.fromkeys(defaulted_inputs, 1))


def test_brand(spark):
    cases = {
        "by Acme": "Acme",
        "By Acme": "By Acme",
        "by Tolby Fields": "TolFields",
        "by ": "by",
        "bby y x": "by x",
    }
    assert_parses(spark, displayed.brand, cases | {"\xa0": None, None: None})


def test_month_day_year(spark):
    invalid_dates = [
        "2/29/2026",
        "13/1/2026",
        "4/1/26",
        "4/1/2026\n",
        " 4/1/2026",
        "004/1/2026",
        "1/1/0000",
        "2026-04-01",
    ]
    cases = {"4/1/2026": date(2026, 4, 1), "02/29/2024": date(2024, 2, 29)}
    assert_parses(spark, month_day_year, cases | dict.fromkeys(invalid_dates))


def test_run_windows(spark):
    run_configs = [
        {"start_date": "4/1/2026"},
        {"days_back": 8, "start_date": "", "end_date": ""},
        {"start_date": "4/1/2026", "end_date": "04/07/2026", "days_back": 30},
        {"start_date": "4/3/2026", "end_date": "4/1/2026", "max_orders": 0},
        {"start_date": "soon", "end_date": "4/1/2026", "max_orders": 5},
    ]
    rows = (
        {"run_id": run_id, "started_at": at("2026-06-15 23:59"), **config}
        for run_id, config in enumerate(run_configs)
    )
    assert [
        tuple(row.values())[1:]
        for row in collect_rows(runs.resolve_run_windows(create_df(spark, RUNS, rows)))
    ] == [
        ("rolling", date(2026, 6, 8), date(2026, 6, 14), 7, 1000),
        ("rolling", date(2026, 6, 7), date(2026, 6, 14), 8, 5000),
        ("backfill", date(2026, 4, 1), date(2026, 4, 7), 7, 1000),
        ("backfill", date(2026, 4, 3), date(2026, 4, 1), -1, 0),
        ("invalid", None, None, None, None),
    ]


def test_json_validation_and_normalization(spark):
    invalid = [
        "",
        " ",
        "{'a': 1}",
        "{a: 1}",
        "[1,]",
        '{"a": 1',
        "{} x",
        "1 2",
        "1,2",
        "NaN",
        "01",
        '"a\tb"',
        "[1]]",
    ]
    invalid += ['1,"reached_end":true}', '1],"reached_end":true}', '1,"b":2']
    valid = {
        " null ": (None, "null"),
        "{}": (0, "{}"),
        '{"b": [1, 2], "a": " x ", "B": true}': (3, '{"B":true,"a":" x ","b":[1,2]}'),
        '{"a": 1, "c": {"d": 1, "d": 2.50}, "a": 3}': (2, '{"a":3,"c":{"d":2.5}}'),
        '[1e400, "1e400", '
        + "9" * 50
        + "]": (None, '[1e400,"1e400",' + "9" * 50 + "]"),
    }
    nested = '{"a":[' * 3000 + "]}" * 3000
    long_number = "1" * 1001
    long_key = '{"' + "k" * 50_001 + '":1}'
    valid |= {
        nested: (1, nested),
        f"[ {long_number} ]": (None, f"[{long_number}]"),
        long_key: (1, long_key),
    }
    invalid += [
        nested[:-1],
        nested + "]",
        nested.replace("[]", "[1 2]"),
        nested.replace("[]", "{1:2}"),
        long_number + ".",
    ]
    cases = {None: ("absent", None, None)} | dict.fromkeys(
        invalid, ("invalid", None, None)
    )
    cases |= {document: ("valid", *result) for document, result in valid.items()}
    records_df = create_df(
        spark,
        RECORDS,
        ({"run_id": 1, "seq": seq, "raw_data": text} for seq, text in enumerate(cases)),
    )
    actual = collect_by_key(
        orders.attach_raw_payload(records_df), "seq", "verdict", "key_count", "payload"
    )
    assert {document: actual[seq] for seq, document in enumerate(cases)} == cases


def test_equivalent_json_normalizes_to_same_payload(spark):
    values = [
        "1.50",
        "-0",
        "-0.0",
        "100.0",
        "0.000000001",
        "9" * 30,
        r'"\u00e9é😀\/"',
        r'"\u001f\b\t\"\\\u007f"',
    ]
    values += ['{"😀":1,"\N{FULLWIDTH TILDE}":null,"é":[],"Z":{}}']
    # Spark's VARIANT type rejects duplicate keys, so every second document is serialized by the Python fallback.
    documents = [
        f'{{{duplicate_entry}"a":{value}}}'
        for value in values
        for duplicate_entry in ("", '"a":0,')
    ]
    documents += [
        "[150]",
        "[1.5E+2]",
        "[0.015]",
        "[15e-3]",
        '"😀"',
        r'"\ud83d\ude00"',
        "1e400",
        "10.0e399",
    ]
    records_df = create_df(
        spark,
        RECORDS,
        (
            {"run_id": 1, "seq": seq, "raw_data": text}
            for seq, text in enumerate(documents)
        ),
    )
    payloads = [
        payload
        for _, payload in sorted(
            collect_by_key(
                orders.attach_raw_payload(records_df), "seq", "payload"
            ).items()
        )
    ]
    assert all(payloads) and payloads[::2] == payloads[1::2]


def test_upsert_accepts_edge_case_json_and_quarantines_out_of_range_price(
    spark, tmp_path
):
    documents = ["[" * 999 + "]" * 999, "1" * 1001, '{"' + "k" * 50_001 + '":1}']
    records = [
        {"run_id": 1, "seq": seq, "order_id": str(seq), "raw_data": text}
        for seq, text in enumerate(documents)
    ]
    item = {
        "run_id": 1,
        "seq": 1,
        "item_pos": 1,
        "name_text": "Tea",
        "price_text": "1e2147483647",
    }
    data = Data.write(tmp_path / "data", order_records=records, item_sightings=[item])
    warehouse_path = tmp_path / "warehouse"
    assert collect_by_key(
        merges.upsert_orders(spark, data, warehouse_path), "raw_data"
    ).keys() == set(documents)
    assert merges.upsert_order_items(spark, data, warehouse_path).isEmpty()
    assert collect_by_key(
        Warehouse(spark, warehouse_path).read("refused_items"), "seq", "reason"
    ) == {1: "out_of_range: unit_price"}


def test_payload_normalization_preserves_values(spark, data):
    documents = {
        (row["run_id"], row["seq"]): row["raw_data"] for row in data.rows(RECORDS)
    }
    rows = collect_rows(merges.attach_raw_payload(spark, data))
    assert len(rows) == len(documents)
    for row in rows:
        document = documents[row["run_id"], row["seq"]]
        assert row["verdict"] == (
            "absent"
            if document is None
            else "valid" if is_json(document) else "invalid"
        )
        if row["verdict"] == "valid":
            expected = parse_exact_json(document)
            assert parse_exact_json(row["payload"]) == expected
            assert row["key_count"] == (
                len(expected) if isinstance(expected, dict) else None
            )
        else:
            assert row["payload"] is row["key_count"] is None
