WITH replayed AS (
    SELECT * FROM order_candidates
    WHERE batch_date IS DISTINCT FROM DATE '2026-07-08'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS FIRST, batch_date NULLS FIRST) = 1
)
SELECT order_id,
    CASE WHEN n.order_id IS NULL THEN 'removed' WHEN o.order_id IS NULL THEN 'added' ELSE 'changed' END AS change,
    o.updated_at AS old_updated_at, n.updated_at AS new_updated_at, o.status AS old_status, n.status AS new_status,
    o.net_amount_eur AS old_net_amount_eur, n.net_amount_eur AS new_net_amount_eur
FROM backfill_daily_batches o FULL JOIN replayed n USING (order_id)
WHERE (o.order_id, o.customer_id, o.created_at, o.updated_at, o.status, o.amount_eur, o.discount_eur, o.net_amount_eur)
    IS DISTINCT FROM (n.order_id, n.customer_id, n.created_at, n.updated_at, n.status, n.amount_eur, n.discount_eur,
        n.net_amount_eur)
