WITH contests AS (
    SELECT 'customers' AS feed, seq, seq AS first_copy, reject_reason,
        if(reject_reason IS NULL, max(seq) FILTER (reject_reason IS NULL) OVER (PARTITION BY customer_id), seq)
            AS winner
    FROM tagged_customers
    UNION ALL
    SELECT 'orders', seq, seq, reject_reason,
        first_value(seq) OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, seq DESC)
    FROM order_rows
    UNION ALL
    SELECT 'events', seq, first_copy, reject_reason,
        if(reject_reason IS NULL, max(first_copy) FILTER (reject_reason IS NULL) OVER (PARTITION BY event_id), seq)
    FROM tagged_events
)
SELECT feed, seq,
    CASE WHEN seq != first_copy THEN 'exact_repeat' WHEN seq != winner THEN 'superseded'
         WHEN contests.reject_reason IS NULL THEN 'clean' ELSE 'rejected' END AS outcome,
    if(outcome = 'rejected', contests.reject_reason, NULL) AS reject_reason,
    CASE outcome WHEN 'exact_repeat' THEN first_copy WHEN 'superseded' THEN winner END AS lost_to_seq
FROM contests
