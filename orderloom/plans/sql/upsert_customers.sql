WITH sighted AS (
    SELECT customer_id,
           row_number() OVER (ORDER BY min([run_id, seq])) AS arrival,
           last(customer_name ORDER BY run_id, seq) FILTER (customer_name IS NOT NULL) AS customer_name,
           last(email ORDER BY run_id, seq) FILTER (email IS NOT NULL) AS email,
           last(phone ORDER BY run_id, seq) FILTER (phone IS NOT NULL) AS phone,
           last(seen_at ORDER BY run_id, seq) AS seen_at
    FROM ${sighted_contacts}
    GROUP BY customer_id
)
SELECT coalesce(c.id, (SELECT coalesce(max(id), 0) FROM customer_contacts) + arrival) AS id,
       customer_id,
       coalesce(s.customer_name, c.customer_name) AS customer_name,
       coalesce(s.email, c.email) AS email,
       coalesce(s.phone, c.phone) AS phone,
       coalesce(s.seen_at, c.synced_at) AS synced_at
FROM customer_contacts c
FULL JOIN sighted s USING (customer_id)
