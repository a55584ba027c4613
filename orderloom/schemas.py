"""Names and declared schemas of the three stored tables and the six feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)

ORDERS = "order_facts"
CONTACTS = "customer_contacts"
LINES = "order_lines"
STORED_TABLES = (ORDERS, CONTACTS, LINES)

# Each stored table's range partition key, followed by any other columns with per-folder min/max statistics.
RANGE_COLUMNS_BY_TABLE = {
    ORDERS: ("order_id", "order_date"),
    CONTACTS: ("customer_id",),
    LINES: ("order_uuid",),
}

RUNS = "ingest_runs"
CAPTURES = "page_captures"
RECORDS = "order_records"
EXPORTS = "export_files"
ORDER_SIGHTINGS = "order_sightings"
ITEM_SIGHTINGS = "item_sightings"

ORDER_COLUMNS: dict[str, DataType] = {
    "order_id": TEXT,
    "order_uuid": TEXT,
    "order_datetime": TIMESTAMP,
    "order_date": DATE,
    "status": TEXT,
    "order_type": TEXT,
    "source": TEXT,
    "store_name": TEXT,
    "listing_name": TEXT,
    "customer_id": TEXT,
    "customer_name": TEXT,
    "item_quantity": INT,
    "order_items_total": MONEY,
    "excise_tax": MONEY,
    "sales_tax": MONEY,
    "service_fee": MONEY,
    "delivery_fee": MONEY,
    "discount_total": MONEY,
    "gross_sales": MONEY,
    "payment_type": TEXT,
    "discount_code": TEXT,
    "customer_notes": TEXT,
    "last_order_note": TEXT,
    "last_delivery_note": TEXT,
    "fulfillment_status": TEXT,
    "fulfillment_status_reason": TEXT,
    "dispatch_status": TEXT,
    "dispatch_status_reason": TEXT,
    "raw_data": TEXT,
}

CONTACT_COLUMNS: dict[str, DataType] = {
    "customer_id": TEXT,
    "customer_name": TEXT,
    "email": TEXT,
    "phone": TEXT,
}

LINE_COLUMNS: dict[str, DataType] = {
    "order_uuid": TEXT,
    "order_id": TEXT,
    "product_name": TEXT,
    "brand": TEXT,
    "category": TEXT,
    "weight": TEXT,
    "unit_price": MONEY,
    "qty": INT,
    "item_total": MONEY,
}


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS: dict[str, StructType] = {
    ORDERS: schema_of(id=LONG, **ORDER_COLUMNS, synced_at=TIMESTAMP),
    CONTACTS: schema_of(id=LONG, **CONTACT_COLUMNS, synced_at=TIMESTAMP),
    LINES: schema_of(id=LONG, **LINE_COLUMNS, synced_at=TIMESTAMP),
    RUNS: schema_of(
        run_id=LONG,
        account_name=TEXT,
        started_at=TIMESTAMP,
        start_date=TEXT,
        end_date=TEXT,
        days_back=INT,
        max_orders=INT,
    ),
    CAPTURES: schema_of(
        capture_id=LONG,
        run_id=LONG,
        kind=TEXT,
        page_no=INT,
        url=TEXT,
        html=TEXT,
        order_date=DATE,
        captured_at=TIMESTAMP,
    ),
    RECORDS: schema_of(run_id=LONG, seq=LONG, **ORDER_COLUMNS, received_at=TIMESTAMP),
    EXPORTS: schema_of(
        file_id=LONG, file_name=TEXT, received_at=TIMESTAMP, csv_text=TEXT
    ),
    ORDER_SIGHTINGS: schema_of(
        run_id=LONG,
        seq=LONG,
        order_uuid=TEXT,
        order_id=TEXT,
        **CONTACT_COLUMNS,
        error=TEXT,
        seen_at=TIMESTAMP,
    ),
    ITEM_SIGHTINGS: schema_of(
        run_id=LONG,
        seq=LONG,
        item_pos=INT,
        order_uuid=TEXT,
        order_id=TEXT,
        name_text=TEXT,
        brand_text=TEXT,
        category_text=TEXT,
        weight_text=TEXT,
        price_text=TEXT,
        qty_text=TEXT,
        total_text=TEXT,
        seen_at=TIMESTAMP,
    ),
}


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).limit(0).select(*columns)
