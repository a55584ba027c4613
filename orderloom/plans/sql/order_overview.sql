SELECT order_id, o.order_uuid, order_date, store_name, status, gross_sales, email, phone,
       count(l.order_id) AS line_count, sum(item_total) AS lines_total
FROM order_facts o LEFT JOIN ${newest_contacts} USING (customer_id) LEFT JOIN order_lines l USING (order_id)
GROUP BY ALL
