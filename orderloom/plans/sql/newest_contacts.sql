SELECT customer_id, email, phone
FROM customer_contacts
QUALIFY id = max(id) OVER (PARTITION BY customer_id)
