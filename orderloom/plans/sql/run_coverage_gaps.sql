WITH covered AS (
    SELECT DISTINCT account_name, window_start + CAST(unnest(range(days_back)) AS INTEGER) AS day
    FROM ${resolve_run_windows}
    JOIN (SELECT run_id, account_name FROM ingest_runs) USING (run_id)
    WHERE run_id IN (SELECT run_id FROM page_captures WHERE kind = 'list' AND html IS NOT NULL)
)
SELECT account_name, day + 1 AS gap_start, next_day - 1 AS gap_end, CAST(next_day - day - 1 AS INTEGER) AS gap_days
FROM (SELECT *, lead(day) OVER (PARTITION BY account_name ORDER BY day) AS next_day FROM covered)
WHERE next_day - day > 1
