WITH sales AS ${store_sales},
calendar AS (
    SELECT store_name, first_day + CAST(unnest(range(last_day - first_day + 1)) AS INTEGER) AS day
    FROM (SELECT store_name, min(order_date) AS first_day, max(order_date) AS last_day FROM sales GROUP BY ALL)
),
totals AS (
    SELECT store_name, day,
           count(*) FILTER (order_date = day) AS total_orders,
           coalesce(sum(gross_sales) FILTER (order_date = day), 0) AS revenue,
           coalesce(sum(gross_sales) FILTER (day - order_date BETWEEN 0 AND 6), 0) AS this_week,
           coalesce(sum(gross_sales) FILTER (day - order_date BETWEEN 7 AND 13), 0) AS last_week,
           coalesce(sum(gross_sales) FILTER (order_date BETWEEN date_trunc('month', day) AND day), 0) AS this_month
    FROM calendar JOIN sales USING (store_name)
    GROUP BY store_name, day
)
SELECT store_name, day AS order_date, total_orders,
       CAST(revenue AS DECIMAL(20, 2)) AS revenue,
       CAST(this_week AS DECIMAL(20, 2)) AS revenue_7d,
       CAST(last_week AS DECIMAL(20, 2)) AS previous_7d,
       CAST(this_week - last_week AS DOUBLE) / nullif(CAST(last_week AS DOUBLE), 0) AS week_change,
       CAST(this_month AS DECIMAL(20, 2)) AS month_to_date
FROM totals
