WITH summed AS (
    SELECT order_id, count(*) AS lines, CAST(sum(item_total) AS DECIMAL(20, 2)) AS lines_total,
           CAST(sum(qty) AS BIGINT) AS lines_qty
    FROM order_lines
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, order_items_total, item_quantity, coalesce(lines, 0) AS line_count, lines_total, lines_qty,
       CAST(lines_total - order_items_total AS DECIMAL(20, 2)) AS difference,
       CASE WHEN id IS NULL THEN 'no_order'
            WHEN lines IS NULL THEN 'no_lines'
            WHEN lines_total IS NULL OR order_items_total IS NULL THEN 'unknown'
            WHEN lines_qty IS NULL OR item_quantity IS NULL THEN 'unknown'
            WHEN lines_total = order_items_total AND lines_qty = item_quantity THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM order_facts
FULL JOIN summed USING (order_id)
