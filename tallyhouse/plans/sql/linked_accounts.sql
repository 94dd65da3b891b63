WITH RECURSIVE uses AS (
    SELECT customer_id, if(contains(email, '@'), email, NULL) AS email FROM dim_customer
    UNION SELECT customer_id, if(contains(email, '@'), email, NULL) FROM tagged_customers WHERE reject_reason IS NULL
), stars AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY email) AS centre FROM uses WHERE email IS NOT NULL
), links AS (
    SELECT customer_id AS a, centre AS b FROM stars UNION SELECT centre, customer_id FROM stars
), reached AS (
    SELECT customer_id, customer_id AS origin FROM uses
    UNION SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
), members AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_size, count(DISTINCT email) AS group_emails
    FROM members JOIN uses USING (customer_id) GROUP BY ALL
)
SELECT customer_id, group_id, group_size, group_emails FROM members JOIN sizes USING (group_id)
