SELECT * EXCLUDE (batch_date) FROM order_candidates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS FIRST, batch_date NULLS FIRST) = 1
