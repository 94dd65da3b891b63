SELECT o.order_id, count(event_id) AS events, count(*) FILTER (event_type = 'view_product') AS views,
    count(*) FILTER (event_type = 'add_to_cart') AS carts,
    count(*) FILTER (event_type = 'checkout_started') AS checkouts,
    min(event_ts) AS first_event_ts
FROM fct_order o
LEFT JOIN placed_events e ON e.customer_id = o.customer_id AND epoch_us(created_at) - epoch_us(event_ts) BETWEEN 1
    AND 86400000000
GROUP BY o.order_id
