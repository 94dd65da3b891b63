SELECT order_id,
    CASE WHEN count(o.order_id) = 0 THEN 'no_order' WHEN count(event_id) = 0 THEN 'no_event'
         WHEN bool_or(p.customer_id != o.customer_id) THEN 'other_customer'
         WHEN count(event_id) > 1 THEN 'repeated_event' ELSE 'matched' END AS finding,
    count(event_id) AS purchases, status, (epoch_us(min(event_ts)) - epoch_us(min(created_at))) / 1e6 AS lag_seconds
FROM fct_order o FULL JOIN (SELECT * FROM fct_event
    WHERE event_type = 'purchase' AND order_id IS NOT NULL) p USING (order_id)
GROUP BY order_id, status
