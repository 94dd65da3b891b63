SELECT order_id, customer_id, created_at, updated_at, status, amount_eur, discount_eur, net_amount_eur, file_id,
    record_no, note
FROM tagged_orders
WHERE origin = 'file'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, seq DESC) = 1
    AND reason_with_stored IS NULL
