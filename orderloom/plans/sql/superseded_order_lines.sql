SELECT id, order_uuid, product_name, qty, item_total,
       first_value(id) OVER latest AS current_id,
       first_value(qty) OVER latest AS current_qty
FROM order_lines
WHERE order_uuid IS NOT NULL AND product_name IS NOT NULL AND synced_at IS NOT NULL
WINDOW latest AS (PARTITION BY order_uuid, product_name ORDER BY synced_at DESC, id DESC)
QUALIFY synced_at < first_value(synced_at) OVER latest
