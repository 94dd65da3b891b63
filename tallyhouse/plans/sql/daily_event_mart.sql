SELECT event_ts::DATE AS dt, source, count(*) AS events,
    count(*) FILTER (event_type = 'view_product') AS views, count(*) FILTER (event_type = 'add_to_cart') AS carts,
    count(*) FILTER (event_type = 'checkout_started') AS checkouts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT customer_id) AS visitors, count(DISTINCT customer_id) FILTER (event_type = 'purchase') AS purchasers,
    (((purchasers * 20000 + visitors) // nullif(2 * visitors, 0)) * 0.0001)::DECIMAL(10, 4) AS conversion_rate
FROM fct_event
WHERE event_ts IS NOT NULL
GROUP BY dt, source
