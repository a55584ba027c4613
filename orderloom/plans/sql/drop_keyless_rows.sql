SELECT DISTINCT run_id, seq, order_id, order_uuid, seen_at
FROM order_sightings
WHERE error IS NULL AND order_id <> '' AND order_uuid <> ''
