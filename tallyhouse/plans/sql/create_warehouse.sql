WITH declared AS (
    SELECT table_name, unnest(string_split(columns, ', ')) AS declaration,
        generate_subscripts(string_split(columns, ', '), 1)::INTEGER AS position
    FROM (VALUES
        ('dim_customer', 'customer_id bigint, signup_ts timestamp, country string, email string, is_active boolean, '
            || 'loaded_at timestamp'),
        ('fct_order', 'order_id bigint, customer_id bigint, created_at timestamp, updated_at timestamp, '
            || 'status string, amount_eur decimal(14,2), discount_eur decimal(14,2), net_amount_eur decimal(14,2), '
            || 'loaded_at timestamp'),
        ('fct_event', 'event_id string, customer_id bigint, event_ts timestamp, event_type string, order_id bigint, '
            || 'source string, loaded_at timestamp'),
        ('mart_daily_sales', 'dt date, paid_orders bigint, unique_buyers bigint, gross_revenue_eur decimal(16,2), '
            || 'net_revenue_eur decimal(16,2), avg_order_value_eur decimal(16,2), refund_rate decimal(10,4), '
            || 'updated_at timestamp')
    ) declarations(table_name, columns)
), counted AS (
    SELECT 'dim_customer' AS table_name, count(*) AS n, list_value(UNPACK(count(COLUMNS(*)))) AS filled
    FROM dim_customer
    UNION ALL SELECT 'fct_order', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM fct_order
    UNION ALL SELECT 'fct_event', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM fct_event
)
SELECT table_name, split_part(declaration, ' ', 1) AS column_name, position,
    split_part(declaration, ' ', 2) AS data_type,
    position = 1 AS is_key, position = 1 OR (table_name = 'mart_daily_sales' AND position <= 5) AS required,
    coalesce(n, 0) AS row_count, coalesce(n - filled[position], 0) AS null_count
FROM declared LEFT JOIN counted USING (table_name)
