WITH gaps AS (
    SELECT *, epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts)) AS gap
    FROM (SELECT DISTINCT event_id, customer_id, event_ts, event_type FROM tagged_events WHERE reject_reason IS NULL)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY customer_id ORDER BY event_ts) AS session_no
    FROM gaps
)
SELECT customer_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered
GROUP BY customer_id, session_no
