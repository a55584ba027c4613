SELECT *, reachable_customers / nullif(customers, 0) AS reachable_share
FROM (
    SELECT store_name, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           count(*) AS total_orders,
           count(nullif(email, '')) AS orders_with_email,
           count(nullif(phone, '')) AS orders_with_phone,
           count(DISTINCT nullif(customer_id, '')) AS customers,
           count(DISTINCT nullif(customer_id, '')) FILTER (email <> '' OR phone <> '') AS reachable_customers
    FROM ${orders_enriched}
    GROUP BY ALL
)
