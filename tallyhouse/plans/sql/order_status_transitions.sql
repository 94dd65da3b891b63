WITH moves AS (
    SELECT a.order_id, a.status AS from_status, b.status AS to_status,
        (epoch_us(b.valid_from) - epoch_us(a.valid_from)) / 1e6 AS seconds
    FROM order_status_history a JOIN order_status_history b ON b.order_id = a.order_id AND b.period_no = a.period_no + 1
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, avg(seconds) AS mean_seconds,
    median(seconds) AS median_seconds
FROM moves
GROUP BY from_status, to_status
