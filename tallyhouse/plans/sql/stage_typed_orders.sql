SELECT seq, batch_date, order_id, customer_id, created_at, updated_at, status, amount, discount, currency, junk_columns
FROM order_rows
