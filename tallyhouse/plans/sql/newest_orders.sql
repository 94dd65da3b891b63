SELECT * FROM order_rows
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, seq DESC) = 1
