WITH timed AS (
    SELECT 'orders' AS feed, seq, batch_date, order_id AS owner, updated_at AS moment FROM order_rows
    UNION ALL SELECT 'events', seq, batch_date, customer_id, event_ts FROM tagged_events
), compared AS (
    SELECT *, max(moment) OVER (PARTITION BY feed, owner ORDER BY seq) > moment AS is_behind
    FROM timed WHERE owner IS NOT NULL AND moment IS NOT NULL
)
SELECT feed, batch_date, (batch_date - moment::DATE)::INTEGER AS lag_days, count(*) AS row_count,
    count(*) FILTER (is_behind) AS out_of_order
FROM compared
GROUP BY ALL
