WITH stored AS (
    SELECT 'order_facts' AS table_name, id, synced_at, gross_sales AS amount, to_json(o) AS cells FROM order_facts o
    UNION ALL
    SELECT 'customer_contacts', id, synced_at, NULL, to_json(c) FROM customer_contacts c
    UNION ALL
    SELECT 'order_lines', id, synced_at, item_total, to_json(l) FROM order_lines l
)
SELECT table_name,
       CAST(date_trunc('month', make_timestamp(epoch_us(synced_at))) AS DATE) AS sync_month,
       count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       CAST(sum(len([name FOR name IN json_keys(cells) IF (cells ->> name) IS NULL])) AS BIGINT) AS null_cells,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS amount
FROM stored
GROUP BY ALL
