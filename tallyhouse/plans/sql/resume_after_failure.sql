WITH applied AS (
    SELECT batch_date, loaded_at, created_at,
        lag(created_at) OVER (PARTITION BY order_id ORDER BY batch_date NULLS FIRST) AS created_before
    FROM daily_order_actions WHERE action != 'kept_stored'
), touched AS (
    SELECT dt, max(loaded_at) AS touched_at
    FROM (SELECT loaded_at, unnest([created_at::DATE, created_before::DATE]) AS dt FROM applied
        WHERE batch_date IS NOT NULL)
    GROUP BY dt
)
SELECT m.* EXCLUDE (basis), coalesce(touched_at, TIMESTAMPTZ '2026-07-01 00:00:00+00') AS updated_at
FROM sales_measures m LEFT JOIN touched USING (dt)
WHERE basis = 'daily loads'
