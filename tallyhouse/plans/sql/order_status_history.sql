WITH kept AS (
    SELECT order_id, updated_at, arg_max(status, seq) AS status
    FROM order_rows
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND status IN ('paid', 'shipped', 'cancelled', 'refunded')
    GROUP BY ALL
), flagged AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY updated_at) AS opens FROM kept
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY order_id ORDER BY updated_at) AS period_no FROM flagged
)
SELECT order_id, period_no, status, min(updated_at) AS valid_from,
    lead(min(updated_at)) OVER (PARTITION BY order_id ORDER BY period_no) AS valid_to, count(*) AS versions
FROM numbered
GROUP BY order_id, period_no, status
