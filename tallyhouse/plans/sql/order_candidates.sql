-- All that could become an order's stored row in daily loads. A stored row has no batch_date.
SELECT *, NULL::DATE AS batch_date FROM fct_order
UNION ALL
SELECT order_id, customer_id, created_at, updated_at, status, amount_eur, discount_eur, net_amount_eur,
    (batch_date + 1)::TIMESTAMPTZ, batch_date
FROM daily_orders
WHERE reason_on_its_date IS NULL
