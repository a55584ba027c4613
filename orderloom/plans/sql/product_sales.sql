SELECT product_name, brand, category, weight,
       count(DISTINCT order_id) AS order_count,
       CAST(sum(qty) AS BIGINT) AS units_sold,
       CAST(sum(item_total) AS DECIMAL(20, 2)) AS total_revenue,
       CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS avg_unit_price,
       min(order_date) AS first_sold,
       max(order_date) AS last_sold
FROM ${items_with_order_date}
GROUP BY ALL
