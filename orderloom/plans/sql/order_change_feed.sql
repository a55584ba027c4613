WITH lasts AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS record_count
    FROM ${accepted_records}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_id DESC, seq DESC) = 1
),
compared AS (
    SELECT l.order_id, record_count, o.id IS NULL AS is_new,
           to_json(o) AS stored, to_json(r) AS result, to_json(l) AS latest,
           [name FOR name IN list_sort(json_keys(result)) IF name NOT IN ('id', 'synced_at')] AS names,
           o.status AS old_status, r.status AS new_status, o.gross_sales AS old_gross, r.gross_sales AS new_gross
    FROM lasts l
    JOIN ${upsert_orders} r ON r.order_id = l.order_id
    LEFT JOIN order_facts o ON o.order_id = l.order_id
),
listed AS (
    SELECT *,
           [name FOR name IN names IF NOT is_new AND (stored ->> name) IS DISTINCT FROM (result ->> name)]
               AS changed_columns,
           [name FOR name IN names IF name <> 'order_uuid' AND (latest ->> name) IS DISTINCT FROM (result ->> name)]
               AS ignored_columns
    FROM compared
)
SELECT order_id,
       CASE WHEN is_new THEN 'insert' WHEN len(changed_columns) > 0 THEN 'update' ELSE 'none' END AS change,
       record_count, changed_columns, ignored_columns, old_status, new_status, old_gross, new_gross
FROM listed
