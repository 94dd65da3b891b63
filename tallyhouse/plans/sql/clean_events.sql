SELECT event_id, customer_id, event_ts, event_type, order_id, source
FROM tagged_events
WHERE seq = first_copy AND reject_reason IS NULL
QUALIFY seq = max(seq) OVER (PARTITION BY event_id)
