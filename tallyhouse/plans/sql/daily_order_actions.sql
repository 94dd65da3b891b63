SELECT *,
    CASE WHEN count(*) OVER earlier = 0 THEN 'inserted'
         WHEN bool_or(updated_at IS NULL) OVER earlier OR updated_at <= max(updated_at) OVER earlier THEN 'kept_stored'
         ELSE 'updated' END AS action
FROM order_candidates
WINDOW earlier AS (PARTITION BY order_id ORDER BY batch_date NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING
    AND 1 PRECEDING)
