WITH new_orders AS (
    SELECT order_id, row_number() OVER (ORDER BY min([run_id, seq])) AS insert_rank
    FROM ${accepted_records} ANTI JOIN order_facts USING (order_id)
    GROUP BY order_id
)
SELECT order_id, id, insert_rank, synced_at
FROM ${upsert_orders}
LEFT JOIN new_orders USING (order_id)
