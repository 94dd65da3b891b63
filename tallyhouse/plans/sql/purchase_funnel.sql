WITH viewed AS (
    SELECT *, min(event_ts) FILTER (event_type = 'view_product') OVER (PARTITION BY customer_id, dt) AS t1
    FROM placed_events
), carted AS (
    SELECT *, min(event_ts) FILTER (event_type = 'add_to_cart' AND event_ts >= t1)
        OVER (PARTITION BY customer_id, dt) AS t2 FROM viewed
), checked_out AS (
    SELECT *, min(event_ts) FILTER (event_type = 'checkout_started' AND event_ts >= t2)
        OVER (PARTITION BY customer_id, dt) AS t3 FROM carted
), journeys AS (
    SELECT customer_id, dt, t1, t2, t3, min(event_ts) FILTER (event_type = 'purchase' AND event_ts >= t3) AS t4
    FROM checked_out WHERE t1 IS NOT NULL GROUP BY ALL
)
SELECT dt, count(t1) AS viewed, count(t2) AS carted, count(t3) AS checked_out, count(t4) AS purchased,
    avg((epoch_us(t4) - epoch_us(t1)) / 1e6) AS mean_seconds_to_purchase
FROM journeys
GROUP BY dt
