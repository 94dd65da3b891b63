WITH neighbours AS (
    SELECT order_id::HUGEINT AS id, lag(order_id) OVER (ORDER BY order_id) AS previous
    FROM (SELECT order_id FROM fct_order UNION SELECT order_id FROM order_rows WHERE order_id IS NOT NULL)
)
SELECT previous + 1 AS first_id, (id - 1)::BIGINT AS last_id, (id - previous - 1)::DECIMAL(20, 0) AS ids
FROM neighbours
WHERE id - previous > 1
