WITH gaps AS (
    SELECT order_id, customer_id, amount_eur, created_at, lag(order_id) OVER alike AS previous_order_id,
        (epoch_us(created_at) - epoch_us(lag(created_at) OVER alike)) / 1e6 AS gap_seconds
    FROM fct_order WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND amount_eur IS NOT NULL
    WINDOW alike AS (PARTITION BY customer_id, amount_eur ORDER BY created_at, order_id)
)
SELECT * EXCLUDE (created_at),
    last_value(if(gap_seconds <= 600, NULL, order_id) IGNORE NULLS)
        OVER (PARTITION BY customer_id, amount_eur ORDER BY created_at, order_id) AS first_order_id
FROM gaps
QUALIFY gap_seconds <= 600
