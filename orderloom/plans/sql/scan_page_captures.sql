SELECT capture_id, run_id, kind, page_no, order_uuid,
       html IS NOT NULL AS loaded,
       strlen(html) AS html_bytes,
       order_uuid IS NOT NULL AND capture_id = max(capture_id) OVER (PARTITION BY run_id, order_uuid) AS chosen
FROM (
    SELECT *,
           CASE WHEN kind = 'detail' THEN
               nullif(regexp_extract(url, '/orders/([0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})', 1), '')
           END AS order_uuid
    FROM page_captures
)
