SELECT store_name, order_month,
       CAST(row_number() OVER (PARTITION BY store_name, order_month ORDER BY revenue DESC, product_name) AS INTEGER)
           AS position,
       product_name, revenue, units_sold, order_count
FROM (
    SELECT store_name, order_month, product_name, CAST(sum(item_total) AS DECIMAL(20, 2)) AS revenue,
           CAST(sum(qty) AS BIGINT) AS units_sold, count(DISTINCT order_id) AS order_count
    FROM order_lines JOIN ${store_sales} USING (order_id)
    WHERE product_name IS NOT NULL AND item_total IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
