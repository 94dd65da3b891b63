WITH loads AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id ORDER BY epoch_us(event_ts) RANGE BETWEEN CURRENT ROW
        AND 59999999 FOLLOWING) AS n
    FROM placed_events
)
SELECT customer_id, dt, max(n) AS peak_events, first(event_ts ORDER BY n DESC, event_ts) AS peak_start,
    count(*) FILTER (n >= 20) AS burst_events, count(*) AS day_events
FROM loads
GROUP BY customer_id, dt
HAVING peak_events >= 20
