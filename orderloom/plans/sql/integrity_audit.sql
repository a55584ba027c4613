SELECT 'order_without_contact' AS check_name, count(*) AS checked,
       count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM customer_contacts)) AS violations
FROM order_facts WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'order_without_lines', count(*),
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL))
FROM order_facts
UNION ALL
SELECT 'order_without_date', count(*), count(*) - count(order_date)
FROM order_facts
UNION ALL
SELECT 'shared_order_uuid', count(*), count(*) FILTER (holders > 1)
FROM (SELECT count(*) OVER (PARTITION BY order_uuid) AS holders FROM order_facts WHERE order_uuid IS NOT NULL)
UNION ALL
SELECT 'contact_without_orders', count(*),
       count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM order_facts WHERE customer_id IS NOT NULL))
FROM customer_contacts
UNION ALL
SELECT 'line_without_order', count(*),
       count(*) FILTER (order_id IS NULL OR order_id NOT IN (SELECT order_id FROM order_facts))
FROM order_lines
UNION ALL
SELECT 'line_uuid_mismatch', count(l.order_uuid = o.order_uuid), count(*) FILTER (l.order_uuid <> o.order_uuid)
FROM order_lines l JOIN order_facts o USING (order_id)
