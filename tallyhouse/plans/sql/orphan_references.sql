SELECT relation, missing_id, count(*) AS row_count, min(seen) AS first_seen, max(seen) AS last_seen
FROM (
    SELECT 'order_customer' AS relation, customer_id AS missing_id, created_at AS seen FROM fct_order
    ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'event_customer', customer_id, event_ts FROM fct_event ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'event_order', order_id, event_ts FROM fct_event ANTI JOIN fct_order USING (order_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
