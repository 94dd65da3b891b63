WITH states AS (
    SELECT customer_id, signup_ts, country, email, is_active, NULL::DATE AS valid_from FROM dim_customer
    UNION ALL SELECT customer_id, signup_ts, country, email, is_active, batch_date FROM daily_customers
), changes AS (
    SELECT * FROM states
    QUALIFY (signup_ts, country, email, is_active)
        IS DISTINCT FROM lag((signup_ts, country, email, is_active))
            OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, row_number() OVER timeline AS version_no, signup_ts, country, email, is_active, valid_from,
    lead(valid_from) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
