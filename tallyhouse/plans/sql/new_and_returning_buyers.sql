WITH paid AS (
    SELECT customer_id, created_at::DATE AS dt, net_amount_eur,
        dt = min(created_at::DATE) OVER (PARTITION BY customer_id) AS is_new
    FROM fct_order WHERE status = 'paid' AND customer_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT dt, count(DISTINCT customer_id) FILTER (is_new) AS new_buyers,
    count(DISTINCT customer_id) FILTER (NOT is_new) AS returning_buyers,
    coalesce(sum(net_amount_eur) FILTER (is_new), 0)::DECIMAL(20, 2) AS new_revenue_eur,
    coalesce(sum(net_amount_eur) FILTER (NOT is_new), 0)::DECIMAL(20, 2) AS returning_revenue_eur,
    (SELECT count(DISTINCT customer_id) FROM paid earlier WHERE earlier.dt <= paid.dt) AS buyers_to_date
FROM paid
GROUP BY dt
