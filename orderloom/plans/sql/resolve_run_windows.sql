WITH settings AS (
    SELECT run_id, max_orders,
           coalesce(start_date <> '' AND end_date <> '', false) AS has_bounds,
           CASE WHEN regexp_full_match(start_date, '\d\d?/\d\d?/\d{4}')
                THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END AS first_day,
           CASE WHEN regexp_full_match(end_date, '\d\d?/\d\d?/\d{4}')
                THEN CAST(try_strptime(end_date, '%m/%d/%Y') AS DATE) END AS last_day,
           CAST(make_timestamp(epoch_us(started_at)) AS DATE) AS today,
           coalesce(days_back, 7) AS days
    FROM ingest_runs
),
windows AS (
    SELECT run_id, 'backfill' AS mode, first_day AS window_start, last_day AS window_end,
           CAST(last_day - first_day + 1 AS INTEGER) AS days_back
    FROM settings
    WHERE first_day IS NOT NULL AND last_day IS NOT NULL
    UNION ALL
    SELECT run_id, 'rolling', today - days, today - 1, days
    FROM settings
    WHERE NOT has_bounds
)
SELECT run_id, coalesce(w.mode, 'invalid') AS mode, window_start, window_end, days_back,
       CASE WHEN w.mode IS NOT NULL THEN coalesce(max_orders, if(days_back > 7, 5000, 1000)) END AS max_orders
FROM settings
LEFT JOIN windows w USING (run_id)
