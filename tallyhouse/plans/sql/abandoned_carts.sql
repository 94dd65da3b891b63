WITH carts AS (
    SELECT *, event_ts + INTERVAL 24 HOURS AS deadline FROM placed_events WHERE event_type = 'add_to_cart'
)
SELECT c.event_id, c.customer_id, c.event_ts,
    if(deadline > (SELECT max(event_ts) FROM placed_events), 'pending', 'abandoned') AS state,
    coalesce(k.event_ts <= deadline, false) AS reached_checkout, p.event_ts AS next_purchase_ts,
    coalesce(is_active AND contains(email, '@'), false) AS reachable
FROM carts c
ASOF LEFT JOIN (SELECT * FROM placed_events WHERE event_type = 'purchase') p ON p.customer_id = c.customer_id
    AND c.event_ts <= p.event_ts
ASOF LEFT JOIN (SELECT * FROM placed_events WHERE event_type = 'checkout_started') k ON k.customer_id = c.customer_id
    AND c.event_ts <= k.event_ts
LEFT JOIN dim_customer d ON d.customer_id = c.customer_id
WHERE p.event_ts IS NULL OR p.event_ts > deadline
