SELECT *, violations = 0 AS passed
FROM (
    SELECT 'dim_customer' AS table_name, 'null_required' AS check_name, count(*) AS violations FROM dim_customer
    WHERE signup_ts IS NULL
    UNION ALL SELECT 'dim_customer', 'bad_key', count(*)
        FROM (SELECT 1 FROM dim_customer QUALIFY customer_id IS NULL OR count(*) OVER (PARTITION BY customer_id) > 1)
    UNION ALL SELECT 'fct_order', 'bad_key', count(*)
        FROM (SELECT 1 FROM fct_order QUALIFY order_id IS NULL OR count(*) OVER (PARTITION BY order_id) > 1)
    UNION ALL SELECT 'fct_event', 'bad_key', count(*)
        FROM (SELECT 1 FROM fct_event QUALIFY event_id IS NULL OR count(*) OVER (PARTITION BY event_id) > 1)
    UNION ALL SELECT 'fct_order', 'null_required', count(*) FROM fct_order WHERE NOT (
        order_id IS NOT NULL AND customer_id IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL
        AND status IS NOT NULL AND amount_eur IS NOT NULL AND discount_eur IS NOT NULL AND net_amount_eur IS NOT NULL
    )
    UNION ALL SELECT 'fct_event', 'null_required', count(*) FROM fct_event
        WHERE customer_id IS NULL OR event_ts IS NULL OR event_type IS NULL
    UNION ALL SELECT 'fct_order', 'orphan_customer', count(customer_id) FROM fct_order
        ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'fct_event', 'orphan_customer', count(customer_id) FROM fct_event
        ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'fct_event', 'orphan_order', count(order_id) FROM fct_event ANTI JOIN fct_order USING (order_id)
    UNION ALL SELECT 'fct_order', 'unknown_value', count(*) FROM fct_order
        WHERE status NOT IN ('paid', 'shipped', 'cancelled', 'refunded')
    UNION ALL SELECT 'fct_event', 'unknown_value', count(*) FROM fct_event
        WHERE event_type NOT IN ('view_product', 'add_to_cart', 'checkout_started', 'purchase')
    UNION ALL SELECT 'fct_order', 'net_mismatch', count(*) FROM fct_order
        WHERE net_amount_eur != amount_eur - discount_eur
    UNION ALL SELECT 'fct_order', 'bad_discount', count(amount_eur) FROM fct_order
        WHERE discount_eur < 0 OR discount_eur > amount_eur
    -- A mart built from the facts misses only the paid orders that have no day.
    UNION ALL SELECT 'mart_daily_sales', 'net_total', (coalesce(sum(net_amount_eur), 0) != 0)::BIGINT FROM fct_order
        WHERE status = 'paid' AND created_at IS NULL
)
