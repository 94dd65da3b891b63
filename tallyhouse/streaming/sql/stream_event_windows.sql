SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, event_type,
    count(DISTINCT event_id) AS events, count(DISTINCT customer_id) AS customers
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, event_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM tagged_events WHERE reject_reason IS NULL
)
GROUP BY window_start, event_type
