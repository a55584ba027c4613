WITH RECURSIVE contact_keys AS (
    SELECT customer_id, lower(regexp_replace(email, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g')) AS contact_key
    FROM customer_contacts
    WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS digits
    FROM customer_contacts
    WHERE length(digits) = 10
),
reachable AS (
    SELECT customer_id, customer_id AS other FROM customer_contacts
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r
    JOIN contact_keys a ON a.customer_id = r.other
    JOIN contact_keys b ON b.contact_key = a.contact_key
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY customer_id
