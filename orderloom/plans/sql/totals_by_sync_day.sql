SELECT table_name, CAST(make_timestamp(epoch_us(synced_at)) AS DATE) AS sync_day,
       count(*) AS row_count, count(filled) AS filled_count, sum(amount) AS amount
FROM (
    SELECT 'order_facts' AS table_name, synced_at, order_uuid AS filled, gross_sales AS amount FROM order_facts
    UNION ALL SELECT 'customer_contacts', synced_at, email, NULL FROM customer_contacts
    UNION ALL SELECT 'order_lines', synced_at, order_id, item_total FROM order_lines
)
GROUP BY ALL
