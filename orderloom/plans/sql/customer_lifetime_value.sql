WITH sales AS ${customer_sales},
spending AS (
    SELECT customer_id, count(*) AS order_count, CAST(sum(gross_sales) AS DECIMAL(20, 2)) AS revenue,
           min(order_date) AS first_order, max(order_date) AS last_order
    FROM sales
    GROUP BY customer_id
),
gaps AS (
    SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM sales)
),
stores AS (
    SELECT customer_id, first(store_name ORDER BY visits DESC, store_name) AS usual_store
    FROM (SELECT customer_id, store_name, count(*) AS visits FROM sales WHERE store_name IS NOT NULL GROUP BY ALL)
    GROUP BY customer_id
)
SELECT spending.*, median_gap_days, usual_store, email, phone
FROM spending
JOIN (SELECT customer_id, median(gap) AS median_gap_days FROM gaps GROUP BY customer_id) USING (customer_id)
LEFT JOIN stores USING (customer_id)
LEFT JOIN ${newest_contacts} USING (customer_id)
