WITH sighted AS (
    SELECT (SELECT coalesce(max(id), 0) FROM order_facts) + row_number() OVER (ORDER BY min([run_id, seq])) AS id,
           order_id,
           last(order_uuid ORDER BY run_id, seq) AS order_uuid,
           first(seen_at ORDER BY run_id, seq) AS synced_at
    FROM ${drop_keyless_rows}
    GROUP BY order_id
)
SELECT o.* REPLACE (coalesce(s.order_uuid, o.order_uuid) AS order_uuid)
FROM order_facts o
LEFT JOIN sighted s ON s.order_id = o.order_id
UNION ALL BY NAME
SELECT * FROM sighted ANTI JOIN order_facts USING (order_id)
