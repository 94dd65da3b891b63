SELECT order_id, customer_id, created_at, updated_at, status, amount, discount, currency, amount_eur, discount_eur,
    net_amount_eur
FROM newest_orders
WHERE reject_reason IS NULL
