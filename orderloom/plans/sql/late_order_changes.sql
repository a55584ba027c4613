WITH states AS (
    SELECT DISTINCT order_id, run_id, seq, status, gross_sales,
           CAST(CAST(make_timestamp(epoch_us(received_at)) AS DATE) - order_date AS INTEGER) AS age_days
    FROM order_records
    WHERE order_id IS NOT NULL
    UNION ALL BY NAME
    SELECT order_id, status, gross_sales FROM order_facts
),
ages AS (
    SELECT age_days, count(*) AS changes, count(DISTINCT order_id) AS order_count
    FROM (
        SELECT *
        FROM states
        WINDOW history AS (PARTITION BY order_id ORDER BY run_id NULLS FIRST, seq)
        QUALIFY row_number() OVER history > 1
            AND (status IS DISTINCT FROM lag(status) OVER history
                 OR gross_sales IS DISTINCT FROM lag(gross_sales) OVER history)
    )
    WHERE age_days IS NOT NULL
    GROUP BY age_days
)
SELECT *,
       sum(changes) OVER (ORDER BY age_days) / sum(changes) OVER () AS cumulative_share,
       age_days > 7 AS beyond_window
FROM ages
