WITH touches AS (
    SELECT * FROM placed_events WHERE event_type IN ('view_product', 'add_to_cart', 'checkout_started') AND source != ''
)
SELECT o.order_id, net_amount_eur, event_id AS touch_event_id, source,
    (epoch_us(created_at) - epoch_us(event_ts)) / 1e6 AS lag_seconds
FROM fct_order o
LEFT JOIN touches t ON t.customer_id = o.customer_id AND epoch_us(created_at) - epoch_us(event_ts) BETWEEN 0
    AND 604800000000
WHERE status = 'paid'
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY event_ts DESC, event_id DESC) = 1
