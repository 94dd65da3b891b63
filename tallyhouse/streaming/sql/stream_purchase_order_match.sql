SELECT event_id, p.order_id, event_ts, count(o.seq) > 0 AS confirmed, min(updated_at) AS confirmed_at
FROM tagged_events p
LEFT JOIN order_rows o ON o.order_id = p.order_id AND status = 'paid' AND updated_at IS NOT NULL
    AND abs(epoch_us(created_at) - epoch_us(event_ts)) <= 3600000000
WHERE p.reject_reason IS NULL AND event_type = 'purchase' AND p.order_id IS NOT NULL
GROUP BY ALL
