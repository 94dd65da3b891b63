WITH buying AS (
    SELECT customer_id, count(*) AS orders, count(*) FILTER (status = 'paid') AS paid_orders,
        count(*) FILTER (status = 'refunded') AS refunded_orders, sum(net_amount_eur) FILTER (status = 'paid') AS net,
        min(created_at) FILTER (status = 'paid') AS first_paid_at,
        max(created_at) FILTER (status = 'paid') AS last_paid_at
    FROM fct_order GROUP BY ALL
), browsing AS (
    SELECT customer_id, count(*) AS events, max(event_ts) AS last_event_ts FROM fct_event GROUP BY ALL
), commonest AS (
    SELECT customer_id, source AS main_source FROM fct_event WHERE source != '' GROUP BY customer_id, source
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, source) = 1
)
SELECT customer_id, country, coalesce(orders, 0) AS orders, coalesce(paid_orders, 0) AS paid_orders,
    coalesce(refunded_orders, 0) AS refunded_orders, coalesce(net, 0)::DECIMAL(20, 2) AS net_revenue_eur,
    first_paid_at, last_paid_at, coalesce(events, 0) AS events, last_event_ts, main_source
FROM dim_customer LEFT JOIN buying USING (customer_id) LEFT JOIN browsing USING (customer_id)
LEFT JOIN commonest USING (customer_id)
