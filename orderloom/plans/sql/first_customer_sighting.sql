WITH candidates AS (
    SELECT *
    FROM ${sighted_contacts}
    WHERE customer_id NOT IN ${known_customers}
    QUALIFY row_number() OVER (PARTITION BY customer_id, run_id ORDER BY seq) = 1
)
SELECT *
FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM candidates e WHERE e.customer_id = c.customer_id AND e.run_id < c.run_id AND e.email IS NOT NULL
)
