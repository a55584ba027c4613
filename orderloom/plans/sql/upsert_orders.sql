WITH records AS ${accepted_records},
firsts AS (
    SELECT (SELECT coalesce(max(id), 0) FROM order_facts) + row_number() OVER (ORDER BY run_id, seq) AS id,
           * EXCLUDE (run_id, seq)
    FROM (SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_id, seq) = 1)
),
lasts AS (
    SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_id DESC, seq DESC) = 1
),
uuids AS (
    SELECT order_id, last(order_uuid ORDER BY run_id, seq) AS order_uuid
    FROM records
    WHERE order_uuid IS NOT NULL
    GROUP BY order_id
),
inserted AS (
    SELECT * FROM order_facts UNION ALL SELECT * FROM firsts ANTI JOIN order_facts USING (order_id)
)
SELECT o.* REPLACE (
    coalesce(u.order_uuid, o.order_uuid) AS order_uuid,
    l.status AS status,
    l.fulfillment_status AS fulfillment_status,
    l.fulfillment_status_reason AS fulfillment_status_reason,
    l.gross_sales AS gross_sales,
    l.discount_total AS discount_total,
    l.raw_data AS raw_data,
    l.received_at AS synced_at
)
FROM inserted o
JOIN lasts l ON l.order_id = o.order_id
LEFT JOIN uuids u ON u.order_id = o.order_id
UNION ALL
SELECT * FROM order_facts ANTI JOIN lasts USING (order_id)
