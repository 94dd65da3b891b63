SELECT customer_id, signup_ts, country, email, is_active
FROM tagged_customers
WHERE reject_reason IS NULL
QUALIFY seq = max(seq) OVER (PARTITION BY customer_id)
