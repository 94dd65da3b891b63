WITH best AS (
    SELECT order_id, customer_id, created_at, updated_at, status, amount_eur, discount_eur, net_amount_eur,
        seq AS applied_seq
    FROM order_rows WHERE reason_with_stored IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, seq) = 1
), applied AS (
    SELECT b.* FROM best b LEFT JOIN fct_order s ON s.order_id = b.order_id
    WHERE s.order_id IS NULL OR s.updated_at < b.updated_at
)
SELECT * FROM applied
UNION ALL
SELECT * EXCLUDE (loaded_at), NULL FROM fct_order ANTI JOIN applied USING (order_id)
