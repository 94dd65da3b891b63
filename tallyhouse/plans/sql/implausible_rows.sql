SELECT * FROM (
    SELECT 'dim_customer' AS table_name, customer_id::VARCHAR AS row_key, unnest([
        if(NOT regexp_full_match(country, '[A-Z]{2}'), 'odd_country', NULL),
        if(NOT regexp_full_match(email, '[^@ ]+@[^@ ]+'), 'odd_email', NULL),
        if(signup_ts > loaded_at, 'dated_after_load', NULL)
    ]) AS finding
    FROM dim_customer
    UNION ALL
    SELECT 'fct_order', order_id::VARCHAR, unnest([
        if(created_at < signup_ts, 'before_signup', NULL),
        if(updated_at < created_at, 'updated_before_created', NULL),
        if(greatest(created_at, updated_at) > o.loaded_at, 'dated_after_load', NULL)
    ])
    FROM fct_order o LEFT JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'fct_event', event_id, unnest([
        if(event_ts < signup_ts, 'before_signup', NULL),
        if(event_ts > e.loaded_at, 'dated_after_load', NULL)
    ])
    FROM fct_event e LEFT JOIN dim_customer USING (customer_id)
)
WHERE finding IS NOT NULL
