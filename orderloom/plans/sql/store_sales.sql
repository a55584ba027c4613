SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month
FROM order_facts
WHERE status = 'Complete' AND store_name IS NOT NULL AND order_date IS NOT NULL
