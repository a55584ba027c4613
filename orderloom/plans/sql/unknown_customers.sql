SELECT run_id, seq, customer_id, customer_name, email, phone,
       customer_id IN (SELECT customer_id FROM customer_contacts) AS is_stored
FROM ${sighted_contacts}
WHERE customer_id NOT IN ${known_customers}
