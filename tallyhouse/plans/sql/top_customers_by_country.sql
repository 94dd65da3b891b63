WITH buyers AS (
    SELECT country, customer_id, count(*) AS paid_orders,
        coalesce(sum(net_amount_eur), 0)::DECIMAL(20, 2) AS net_revenue_eur
    FROM fct_order JOIN dim_customer USING (customer_id) WHERE status = 'paid' GROUP BY ALL
)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY net_revenue_eur DESC, customer_id)::INTEGER AS place,
    customer_id, paid_orders, net_revenue_eur,
    net_revenue_eur / nullif(sum(net_revenue_eur) OVER (PARTITION BY country), 0) AS country_share
FROM buyers
QUALIFY place <= 10
