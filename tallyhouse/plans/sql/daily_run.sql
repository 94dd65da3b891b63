WITH actions AS (
    SELECT 'customers' AS feed, batch_date, if(
        customer_id IN (SELECT customer_id FROM dim_customer) OR batch_date > min(batch_date)
            OVER (PARTITION BY customer_id),
        'updated', 'inserted'
    ) AS kind
    FROM daily_customers
    UNION ALL
    SELECT 'events', batch_date, if(
        event_id IN (SELECT event_id FROM fct_event) OR batch_date > min(batch_date) OVER (PARTITION BY event_id),
        'updated', 'inserted'
    )
    FROM daily_events
    UNION ALL SELECT 'orders', batch_date, action FROM daily_order_actions WHERE batch_date IS NOT NULL
    UNION ALL SELECT feed, batch_date, if(reject_reason IS NULL, 'raw', 'rejected') FROM daily_verdicts
    UNION ALL SELECT unnest(['customers', 'orders', 'events']), batch_date, ''
        FROM (SELECT DISTINCT batch_date FROM daily_verdicts)
), counted AS (
    SELECT batch_date, feed,
        count(*) FILTER (kind IN ('raw', 'rejected')) AS raw_rows, count(*) FILTER (kind = 'rejected') AS rejected,
        count(*) FILTER (kind = 'inserted') AS inserted, count(*) FILTER (kind = 'updated') AS updated,
        count(*) FILTER (kind = 'kept_stored') AS kept_stored
    FROM actions GROUP BY ALL
)
SELECT batch_date, feed, raw_rows, rejected, raw_rows - rejected - inserted - updated - kept_stored AS dropped,
    inserted, updated, kept_stored,
    (sum(inserted) OVER (PARTITION BY feed ORDER BY batch_date) + CASE feed
        WHEN 'customers' THEN (SELECT count(*) FROM dim_customer)
        WHEN 'orders' THEN (SELECT count(*) FROM fct_order)
        ELSE (SELECT count(*) FROM fct_event) END)::BIGINT AS table_rows
FROM counted
