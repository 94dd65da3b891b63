WITH days AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS dt FROM order_feed
)
SELECT dt, status,
    count(*) FILTER (valid_from::DATE <= dt AND (valid_to IS NULL OR valid_to::DATE > dt)) AS orders,
    count(*) FILTER (valid_from::DATE = dt) AS entered, count(*) FILTER (valid_to::DATE = dt) AS exited
FROM (SELECT dt, unnest(['paid', 'shipped', 'cancelled', 'refunded']) AS status FROM days)
LEFT JOIN order_status_history USING (status)
GROUP BY ALL
