WITH records AS (
    SELECT *, row_number() OVER history AS turn, lag(status) OVER history AS status_before,
           count(*) OVER (PARTITION BY order_id) AS all_records
    FROM (SELECT DISTINCT * FROM order_records WHERE order_id IS NOT NULL)
    WINDOW history AS (PARTITION BY order_id ORDER BY run_id, seq)
)
SELECT order_id,
       CAST(row_number() OVER periods AS INTEGER) AS version,
       status,
       coalesce(lead(turn) OVER periods, all_records + 1) - turn AS record_count,
       received_at AS valid_from,
       lead(received_at) OVER periods AS valid_to
FROM records
WHERE turn = 1 OR status IS DISTINCT FROM status_before
WINDOW periods AS (PARTITION BY order_id ORDER BY turn)
