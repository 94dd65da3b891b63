SELECT delivery_id, count(*) AS row_count,
    count(*) FILTER (reject_reason = 'invalid_event_id') AS invalid_event_id,
    count(*) FILTER (reject_reason = 'invalid_customer_id') AS invalid_customer_id,
    count(*) FILTER (reject_reason = 'invalid_event_ts') AS invalid_event_ts,
    count(*) FILTER (reject_reason = 'invalid_event_type') AS invalid_event_type,
    count(*) FILTER (reject_reason = 'invalid_order_id') AS invalid_order_id,
    count(reject_reason) / count(*) AS reject_rate, count(reject_reason) * 10 > count(*) AS alert
FROM tagged_events
GROUP BY delivery_id
