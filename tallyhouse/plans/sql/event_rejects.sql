SELECT seq, batch_date, event_id, customer_id, event_ts, event_type, order_id, source, reject_reason
FROM tagged_events
WHERE seq = first_copy AND reject_reason IS NOT NULL
