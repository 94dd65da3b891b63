SELECT order_id, updated_at,
    count(DISTINCT (customer_id, created_at, status, amount + 0, discount + 0, currency)) AS variants,
    count(*) AS row_count, min(seq) AS first_seq, max(seq) AS last_seq, count(DISTINCT batch_date) AS batches,
    updated_at = max(updated_at) OVER (PARTITION BY order_id) AS is_newest
FROM order_rows
WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY order_id, updated_at
QUALIFY variants > 1
