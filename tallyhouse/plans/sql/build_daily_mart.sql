WITH touched AS (
    SELECT unnest([a.created_at::DATE, s.created_at::DATE]) AS dt FROM applied_orders a
    LEFT JOIN fct_order s USING (order_id)
)
SELECT * EXCLUDE (basis),
    if(dt IN (SELECT dt FROM touched), TIMESTAMPTZ '2026-07-15 00:00:00+00', TIMESTAMPTZ '2026-07-01 00:00:00+00')
        AS updated_at
FROM sales_measures
WHERE basis = 'one load'
