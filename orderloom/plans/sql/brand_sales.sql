SELECT *,
       CAST(total_revenue AS DOUBLE) / nullif(CAST(sum(total_revenue) OVER (PARTITION BY category) AS DOUBLE), 0)
           AS category_share,
       CAST(rank() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (
    SELECT category, brand, count(DISTINCT order_id) AS order_count, count(DISTINCT product_name) AS product_count,
           CAST(sum(qty) AS BIGINT) AS units_sold, CAST(sum(item_total) AS DECIMAL(20, 2)) AS total_revenue
    FROM order_lines
    GROUP BY ALL
)
