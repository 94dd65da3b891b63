WITH sent AS (
    SELECT customer_id, last(country ORDER BY batch_date) AS country, last(is_active ORDER BY batch_date) AS is_active,
        (min(batch_date) + 1)::TIMESTAMPTZ AS loaded_at
    FROM daily_customers GROUP BY customer_id
), dimension AS (
    SELECT s.* REPLACE (if(d.customer_id IS NULL, s.loaded_at, d.loaded_at) AS loaded_at)
    FROM sent s LEFT JOIN dim_customer d ON d.customer_id = s.customer_id
    UNION ALL SELECT customer_id, country, is_active, loaded_at FROM dim_customer ANTI JOIN sent USING (customer_id)
), buying AS (
    SELECT customer_id, count(*) AS orders, sum(net_amount_eur) FILTER (status = 'paid') AS net
    FROM backfill_daily_batches GROUP BY ALL
), browsing AS (
    SELECT customer_id, count(*) AS events
    FROM (
        SELECT arg_max(customer_id, batch_date) AS customer_id FROM daily_events GROUP BY event_id
        UNION ALL SELECT customer_id FROM fct_event ANTI JOIN daily_events USING (event_id)
    )
    GROUP BY ALL
)
SELECT dimension.*, coalesce(orders, 0) AS orders, coalesce(net, 0)::DECIMAL(20, 2) AS net_revenue_eur,
    coalesce(events, 0) AS events
FROM dimension LEFT JOIN buying USING (customer_id) LEFT JOIN browsing USING (customer_id)
