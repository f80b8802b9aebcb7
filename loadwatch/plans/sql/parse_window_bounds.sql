-- UTC dates of each scheduled run's window bounds.
WITH b AS (
    SELECT run_id, monitor,
           CASE WHEN regexp_full_match(window_start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN CAST(timezone('UTC', try_cast(window_start AS TIMESTAMPTZ)) AS DATE) END AS start_date,
           CASE WHEN regexp_full_match(window_end, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN CAST(timezone('UTC', try_cast(window_end AS TIMESTAMPTZ)) AS DATE) END AS end_date
    FROM monitor_windows
)
SELECT run_id, monitor, start_date, end_date, CAST(date_diff('day', start_date, end_date) + 1 AS INTEGER) AS n_days FROM b
