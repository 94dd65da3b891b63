WITH days AS (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE AS dt
    FROM fct_order
), paid AS (
    SELECT customer_id, created_at::DATE AS day, net_amount_eur AS net FROM fct_order WHERE status = 'paid'
)
SELECT dt, count(*) FILTER (day = dt) AS paid_orders,
    coalesce(sum(net) FILTER (day = dt), 0)::DECIMAL(20, 2) AS net_revenue_eur,
    coalesce(sum(net) FILTER (day > dt - 7), 0)::DECIMAL(20, 2) AS net_revenue_7d_eur,
    count(DISTINCT customer_id) FILTER (day > dt - 7) AS buyers_7d,
    coalesce(sum(net) FILTER (day >= date_trunc('month', dt)), 0)::DECIMAL(20, 2) AS net_revenue_mtd_eur,
    net_revenue_eur / nullif(sum(net) FILTER (day = dt - 7), 0) - 1 AS week_change
FROM days LEFT JOIN paid ON day BETWEEN dt - 31 AND dt
GROUP BY dt
