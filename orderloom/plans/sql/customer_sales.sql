SELECT *
FROM order_facts
WHERE status = 'Complete' AND customer_id <> '' AND order_date IS NOT NULL
