WITH compared AS (
    SELECT customer_id, c.customer_id IS NOT NULL AS is_sent, s.customer_id IS NOT NULL AS is_stored,
        [attribute FOR attribute IN [
            {name: 'signup_ts', differs: c.signup_ts IS DISTINCT FROM s.signup_ts, is_null: c.signup_ts IS NULL},
            {name: 'country', differs: c.country IS DISTINCT FROM s.country, is_null: c.country IS NULL},
            {name: 'email', differs: c.email IS DISTINCT FROM s.email, is_null: c.email IS NULL},
            {name: 'is_active', differs: c.is_active IS DISTINCT FROM s.is_active, is_null: c.is_active IS NULL}
        ] IF attribute.differs AND c.customer_id = s.customer_id] AS changed
    FROM clean_customers c FULL JOIN dim_customer s USING (customer_id)
)
SELECT customer_id,
    CASE WHEN NOT is_stored THEN 'new' WHEN NOT is_sent THEN 'not_sent' WHEN len(changed) > 0 THEN 'changed'
        ELSE 'same' END AS change,
    coalesce(array_to_string([a.name FOR a IN changed], ','), '') AS changed_columns,
    coalesce(array_to_string([a.name FOR a IN changed IF a.is_null], ','), '') AS erased_columns
FROM compared
