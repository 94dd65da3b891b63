WITH buyers AS (
    SELECT customer_id, (max(max(created_at)::DATE) OVER () - max(created_at)::DATE)::INTEGER AS recency_days,
        count(*) AS paid_orders, sum(net_amount_eur)::DECIMAL(20, 2) AS net_revenue_eur
    FROM fct_order
    WHERE status = 'paid' AND customer_id IS NOT NULL AND created_at IS NOT NULL AND net_amount_eur IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY paid_orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY net_revenue_eur) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
