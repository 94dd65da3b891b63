-- Every row that the three tables hold at some time, from the date that brings it; a stored row has no date.
WITH sent AS (
    SELECT 'dim_customer' AS table_name, customer_id::VARCHAR AS row_key, * FROM (
        FROM dim_customer
        UNION ALL BY NAME SELECT batch_date, customer_id, signup_ts, country, email, is_active FROM daily_customers
    )
    UNION ALL BY NAME SELECT 'fct_event' AS table_name, event_id AS row_key, * FROM (
        FROM fct_event
        UNION ALL BY NAME
        SELECT batch_date, event_id, customer_id, event_ts, event_type, order_id, source FROM daily_events
    )
)
SELECT *, lead(batch_date) OVER (PARTITION BY table_name, row_key ORDER BY batch_date NULLS FIRST) AS replaced_on
FROM (
    SELECT * REPLACE (first_value(if(batch_date IS NULL, loaded_at, (batch_date + 1)::TIMESTAMPTZ))
        OVER (PARTITION BY table_name, row_key ORDER BY batch_date NULLS FIRST) AS loaded_at)
    FROM sent
    UNION ALL BY NAME SELECT 'fct_order' AS table_name, order_id::VARCHAR AS row_key, * EXCLUDE (action)
    FROM daily_order_actions WHERE action != 'kept_stored'
)
