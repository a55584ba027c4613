SELECT customer_id
FROM customer_contacts
WHERE email IS NOT NULL
