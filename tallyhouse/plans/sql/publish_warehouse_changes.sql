WITH packed AS (
    SELECT batch_date, table_name, row_key, struct_pack(customer_id, signup_ts, country, email, is_active, order_id,
        created_at, updated_at, status, amount_eur, discount_eur, net_amount_eur, event_id, event_ts, event_type,
        source, loaded_at) AS new_row
    FROM row_versions
), differing AS (
    SELECT *, lag(new_row) OVER (PARTITION BY table_name, row_key ORDER BY batch_date NULLS FIRST) AS old_row
    FROM packed QUALIFY batch_date IS NOT NULL AND new_row IS DISTINCT FROM old_row
)
SELECT batch_date, table_name, row_key, if(old_row IS NULL, 'insert', 'after') AS change, new_row.* FROM differing
UNION ALL SELECT batch_date, table_name, row_key, 'before', old_row.* FROM differing WHERE old_row IS NOT NULL
