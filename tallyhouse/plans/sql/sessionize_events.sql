WITH gaps AS (
    SELECT *, epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts, event_id))
        AS gap
    FROM placed_events
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800000000)
        OVER (PARTITION BY customer_id ORDER BY event_ts, event_id) AS session_no
    FROM gaps
)
SELECT customer_id, session_no, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    first(source ORDER BY event_ts, event_id) AS entry_source, last(event_type ORDER BY event_ts, event_id) AS exit_type
FROM numbered
GROUP BY customer_id, session_no
