WITH tested AS (
    SELECT seq, order_id, unnest(range(1, 10))::INTEGER AS priority,
        unnest([
            'invalid_order_id', 'invalid_customer_id', 'orphan_customer_id', 'invalid_created_at', 'invalid_updated_at',
            'invalid_status', 'invalid_amount', 'invalid_discount', 'invalid_currency'
        ]) AS rule,
        unnest([
            order_id IS NULL, customer_id IS NULL, customer_id IS NOT NULL AND arrived_on IS NULL,
            created_at IS NULL, updated_at IS NULL,
            (status IN ('paid', 'shipped', 'cancelled', 'refunded')) IS NOT TRUE,
            (amount > 0) IS NOT TRUE, discount IS NULL OR discount < 0 OR discount > amount, rate IS NULL
        ]) AS broken
    FROM order_rows
)
SELECT seq, rule AS reject_reason, priority, order_id, priority = min(priority) OVER (PARTITION BY seq) AS is_first
FROM tested
WHERE broken
