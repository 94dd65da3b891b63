-- The mart of the clean feed alone, of the stored orders after one load, and after all daily loads.
WITH sums AS (
    SELECT basis, created_at::DATE AS dt, count(*) AS orders,
        count(*) FILTER (status = 'paid') AS paid_orders,
        count(*) FILTER (status = 'refunded') AS refunds,
        count(DISTINCT customer_id) FILTER (status = 'paid') AS unique_buyers,
        count(net_amount_eur) FILTER (status = 'paid') AS priced,
        coalesce(sum(amount_eur) FILTER (status = 'paid'), 0) AS gross,
        coalesce(sum(net_amount_eur) FILTER (status = 'paid'), 0) AS net
    FROM (
        SELECT 'feed' AS basis, * FROM clean_orders
        UNION ALL BY NAME SELECT 'one load' AS basis, * FROM load_orders
        UNION ALL BY NAME SELECT 'daily loads' AS basis, * FROM backfill_daily_batches
    )
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT basis, dt, paid_orders, unique_buyers,
    gross::DECIMAL(16, 2) AS gross_revenue_eur, net::DECIMAL(16, 2) AS net_revenue_eur,
    ((sign(net) * (((abs(net) * 200)::BIGINT + priced) // nullif(2 * priced, 0))) * 0.01)::DECIMAL(16, 2)
        AS avg_order_value_eur,
    (((refunds * 20000 + orders) // (2 * orders)) * 0.0001)::DECIMAL(10, 4) AS refund_rate
FROM sums
