WITH cells AS (
    SELECT 'customers' AS feed, batch_date,
        unnest(['customer_id', 'signup_ts', 'country', 'email', 'is_active']) AS column_name,
        unnest([customer_id, signup_ts, country, email, is_active]) AS cell
    FROM customer_feed
    UNION ALL
    SELECT 'orders', batch_date,
        unnest(['order_id', 'customer_id', 'created_at', 'updated_at', 'status', 'amount', 'discount', 'currency']),
        unnest([order_id, customer_id, created_at, updated_at, status, amount, discount, currency])
    FROM order_feed
    UNION ALL
    SELECT 'events', batch_date, unnest(['event_id', 'customer_id', 'event_ts', 'event_type', 'order_id', 'source']),
        unnest([event_id, customer_id, event_ts, event_type, order_id, source])
    FROM event_feed
), valued AS (
    SELECT *, CASE
        WHEN column_name IN ('customer_id', 'order_id') THEN id::VARCHAR
        WHEN column_name IN ('signup_ts', 'created_at', 'updated_at', 'event_ts') THEN instant::VARCHAR
        WHEN column_name IN ('amount', 'discount') THEN if(number = 0, '0', number::VARCHAR)
        WHEN column_name IN ('country', 'currency') THEN upper_text
        WHEN column_name = 'is_active' THEN flag::VARCHAR
        WHEN column_name = 'event_id' THEN text
        ELSE lower_text END AS parsed
    FROM cells LEFT JOIN parsed_values ON raw = cell
)
SELECT feed, batch_date, column_name, count(*) AS row_count, count(*) - count(raw) AS missing_count,
    count(*) FILTER (text = '') AS blank_count, count(raw) - count(parsed) AS junk_count,
    count(DISTINCT parsed) AS distinct_count, coalesce(max(length(raw)), 0)::INTEGER AS max_length
FROM valued
GROUP BY ALL
