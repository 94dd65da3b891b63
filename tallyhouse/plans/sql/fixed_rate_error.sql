WITH compared AS (
    SELECT created_at::DATE AS dt, currency, net_amount_eur,
        TRY_CAST(round_even(o.amount * eur_rate * 100, 0) / 100 AS DECIMAL(14, 2))
            - TRY_CAST(round_even(discount * eur_rate * 100, 0) / 100 AS DECIMAL(14, 2)) AS dated_net
    FROM clean_orders o JOIN convert_with_dated_rates USING (order_id, currency)
    WHERE status = 'paid' AND currency != 'EUR'
)
SELECT dt, currency, count(*) AS paid_orders, count(*) - count(dated_net) AS unrated_orders,
    coalesce(sum(net_amount_eur) FILTER (dated_net IS NOT NULL), 0)::DECIMAL(20, 2) AS fixed_net_eur,
    coalesce(sum(dated_net), 0)::DECIMAL(20, 2) AS dated_net_eur,
    (fixed_net_eur - dated_net_eur)::DECIMAL(20, 2) AS error_eur
FROM compared
GROUP BY dt, currency
