WITH donors AS (
    SELECT * FROM ${accepted_records} QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_id, seq) = 1
),
stubs AS (
    SELECT *
    FROM order_facts
    WHERE COLUMNS(* EXCLUDE (
        id, order_id, order_uuid, status, fulfillment_status, fulfillment_status_reason, gross_sales,
        discount_total, raw_data, synced_at
    )) IS NULL
)
SELECT s.id, s.order_id, s.order_uuid, d.order_datetime, d.order_date, s.status, d.order_type, d.source,
       d.store_name, d.listing_name, d.customer_id, d.customer_name, d.item_quantity,
       d.order_items_total, d.excise_tax, d.sales_tax, d.service_fee, d.delivery_fee, s.discount_total,
       s.gross_sales, d.payment_type, d.discount_code, d.customer_notes, d.last_order_note,
       d.last_delivery_note, s.fulfillment_status, s.fulfillment_status_reason, d.dispatch_status,
       d.dispatch_status_reason, s.raw_data, s.synced_at,
       d.order_id IS NOT NULL AS repaired
FROM stubs s
LEFT JOIN donors d ON d.order_id = s.order_id
