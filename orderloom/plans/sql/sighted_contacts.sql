SELECT DISTINCT run_id, seq, customer_id, customer_name, email, phone, seen_at
FROM order_sightings
WHERE error IS NULL AND customer_id <> ''
