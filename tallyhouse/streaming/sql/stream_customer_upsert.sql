WITH sent AS (
    SELECT customer_id, signup_ts, country, email, is_active, seq AS last_seq,
        count(*) OVER (PARTITION BY customer_id) AS rows_seen
    FROM tagged_customers WHERE reject_reason IS NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY customer_id)
)
SELECT * FROM sent
UNION ALL
SELECT * EXCLUDE (loaded_at), NULL, 0 FROM dim_customer ANTI JOIN sent USING (customer_id)
