WITH sales AS (
    SELECT *,
           nullif(upper(regexp_replace(discount_code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g')), '') AS code,
           customer_id <> ''
               AND row_number() OVER (PARTITION BY customer_id ORDER BY order_datetime NULLS LAST, id) = 1 AS is_first,
           count(*) OVER (PARTITION BY customer_id) AS customer_orders
    FROM order_facts
    WHERE status = 'Complete'
)
SELECT code, count(*) AS order_count,
       CAST(sum(gross_sales) AS DECIMAL(20, 2)) AS gross_revenue,
       CAST(sum(discount_total) AS DECIMAL(20, 2)) AS total_discounts,
       count(DISTINCT nullif(customer_id, '')) AS customers,
       count(*) FILTER (is_first) AS new_customers,
       count(*) FILTER (is_first AND customer_orders > 1) AS returning_customers
FROM sales
GROUP BY code
