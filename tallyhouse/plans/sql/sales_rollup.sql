SELECT ['month_country', 'month', 'country', 'total'][grouping(month, country) + 1] AS level, month, country,
    count(*) AS orders, count(*) FILTER (status = 'paid') AS paid_orders,
    count(DISTINCT customer_id) FILTER (status = 'paid') AS unique_buyers,
    coalesce(sum(amount_eur) FILTER (status = 'paid'), 0)::DECIMAL(20, 2) AS gross_revenue_eur,
    coalesce(sum(net_amount_eur) FILTER (status = 'paid'), 0)::DECIMAL(20, 2) AS net_revenue_eur,
    (((count(*) FILTER (status = 'refunded') * 20000 + count(*)) // nullif(2 * count(*), 0)) * 0.0001)::DECIMAL(10, 4)
        AS refund_rate
FROM (SELECT *, date_trunc('month', created_at)::DATE AS month FROM orders_with_country WHERE created_at IS NOT NULL)
GROUP BY CUBE (month, country)
