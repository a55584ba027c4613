WITH baskets AS (
    SELECT order_uuid, run_id, product_name,
           CAST(sum(qty) AS BIGINT) AS qty, CAST(sum(item_total) AS DECIMAL(20, 2)) AS total
    FROM ${cleaned_items}
    WHERE is_usable AND order_uuid <> ''
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(run_id) OVER (PARTITION BY order_uuid ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT order_uuid, run_id FROM baskets)
    QUALIFY previous_run_id IS NOT NULL
),
older AS (
    SELECT s.*, product_name, qty AS old_qty, total AS old_total
    FROM steps s JOIN baskets b ON b.order_uuid = s.order_uuid AND b.run_id = s.previous_run_id
),
newer AS (
    SELECT s.*, product_name, qty AS new_qty, total AS new_total
    FROM steps s JOIN baskets b ON b.order_uuid = s.order_uuid AND b.run_id = s.run_id
)
SELECT order_uuid, run_id, product_name, previous_run_id,
       CASE WHEN old_qty IS NULL THEN 'added' WHEN new_qty IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_qty, new_qty, old_total, new_total
FROM older
FULL JOIN newer USING (order_uuid, run_id, previous_run_id, product_name)
WHERE old_qty IS DISTINCT FROM new_qty OR old_total IS DISTINCT FROM new_total
