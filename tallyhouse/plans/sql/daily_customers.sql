-- Each date's clean customers.
SELECT * FROM tagged_customers
WHERE reject_reason IS NULL
QUALIFY seq = max(seq) OVER (PARTITION BY batch_date, customer_id)
