-- Every event row. "first_copy" is the lowest seq among the rows with its text.
SELECT seq, batch_date, delivery_id, i.text AS event_id, c.id AS customer_id, t.instant AS event_ts,
    y.lower_text AS event_type, o.id AS order_id, s.lower_text AS source,
    CASE WHEN coalesce(i.text, '') = '' THEN 'invalid_event_id'
         WHEN c.id IS NULL THEN 'invalid_customer_id'
         WHEN t.instant IS NULL THEN 'invalid_event_ts'
         WHEN (y.lower_text IN ('view_product', 'add_to_cart', 'checkout_started', 'purchase')) IS NOT TRUE
             THEN 'invalid_event_type'
         WHEN o.raw IS NOT NULL AND o.id IS NULL THEN 'invalid_order_id' END AS reject_reason,
    min(seq) OVER (PARTITION BY i.raw, c.raw, t.raw, y.raw, o.raw, s.raw) AS first_copy,
    min(seq) OVER (PARTITION BY batch_date, i.raw, c.raw, t.raw, y.raw, o.raw, s.raw) AS first_copy_of_date
FROM event_feed f
LEFT JOIN parsed_values i ON i.raw = f.event_id
LEFT JOIN parsed_values c ON c.raw = f.customer_id
LEFT JOIN parsed_values t ON t.raw = f.event_ts
LEFT JOIN parsed_values y ON y.raw = f.event_type
LEFT JOIN parsed_values o ON o.raw = f.order_id
LEFT JOIN parsed_values s ON s.raw = f.source
