SELECT seq, batch_date, order_id, customer_id, created_at, updated_at, status, amount, discount, currency, reject_reason
FROM newest_orders
WHERE reject_reason IS NOT NULL
