WITH items AS (
    SELECT *, row_number() OVER (ORDER BY run_id, seq, item_pos) AS turn FROM ${cleaned_items} WHERE is_usable
),
sighted AS (
    SELECT (SELECT coalesce(max(id), 0) FROM order_lines) + row_number() OVER (ORDER BY min(turn)) AS id,
           order_uuid,
           first(order_id ORDER BY turn) AS order_id,
           product_name,
           last(brand ORDER BY turn) AS brand,
           last(category ORDER BY turn) AS category,
           first(weight ORDER BY turn) AS weight,
           last(unit_price ORDER BY turn) AS unit_price,
           qty,
           last(item_total ORDER BY turn) AS item_total,
           last(seen_at ORDER BY turn) AS synced_at
    FROM items
    GROUP BY order_uuid, product_name, qty, CASE WHEN order_uuid IS NULL THEN turn END
)
SELECT * FROM order_lines ANTI JOIN sighted USING (order_uuid, product_name, qty)
UNION ALL
SELECT s.* REPLACE (l.id AS id, l.order_id AS order_id, l.weight AS weight)
FROM sighted s
JOIN order_lines l ON l.order_uuid = s.order_uuid AND l.product_name = s.product_name AND l.qty = s.qty
UNION ALL
SELECT * FROM sighted ANTI JOIN order_lines USING (order_uuid, product_name, qty)
