SELECT date_trunc('month', created_at)::DATE AS month,
    CASE WHEN amount_eur > 0 AND discount_eur >= 0 THEN
        [percent FOR percent IN [0, 10, 25, 50, 100] IF discount_eur * 100 <= amount_eur * percent][1]
    END AS up_to_percent,
    count(*) AS orders, count(*) FILTER (status = 'paid') AS paid_orders,
    coalesce(sum(net_amount_eur) FILTER (status = 'paid'), 0)::DECIMAL(20, 2) AS net_revenue_eur,
    coalesce(sum(discount_eur) FILTER (status = 'paid'), 0)::DECIMAL(20, 2) AS discounts_eur,
    (((count(*) FILTER (status = 'refunded') * 20000 + orders) // (2 * orders)) * 0.0001)::DECIMAL(10, 4) AS refund_rate
FROM fct_order
WHERE created_at IS NOT NULL
GROUP BY 1, 2
