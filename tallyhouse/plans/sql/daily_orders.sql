-- Each date's newest version of each order.
SELECT * FROM order_rows
QUALIFY row_number() OVER (PARTITION BY batch_date, order_id ORDER BY updated_at DESC NULLS LAST, seq DESC) = 1
