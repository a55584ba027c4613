SELECT o.*, c.email, c.phone
FROM order_facts o
LEFT JOIN ${newest_contacts} c USING (customer_id)
