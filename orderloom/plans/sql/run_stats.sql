WITH written AS ${first_customer_sighting},
named AS (
    SELECT run_id
    FROM ${clean_item_attributes}
    SEMI JOIN (SELECT * FROM order_sightings WHERE error IS NULL) USING (run_id, seq)
),
counted AS (
    SELECT *,
           (SELECT count(*) FROM written w WHERE w.run_id = h.run_id) AS customers,
           (SELECT count(*) FROM named n WHERE n.run_id = h.run_id) AS items
    FROM ${run_health} h
)
SELECT run_id, orders, customers, items, orders - customers AS skipped, errors, failed
FROM counted
