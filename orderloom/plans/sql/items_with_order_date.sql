SELECT l.*, o.order_date
FROM order_lines l
LEFT JOIN order_facts o USING (order_id)
