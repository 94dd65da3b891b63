-- Checks every state in full, and then finds the runs of consecutive states.
WITH violations AS (
    SELECT r.state_no, r.table_name, r.row_key, unnest([
        if(CASE r.table_name
            WHEN 'dim_customer' THEN r.signup_ts IS NULL
            WHEN 'fct_event' THEN r.customer_id IS NULL OR r.event_ts IS NULL OR r.event_type IS NULL
            ELSE r.customer_id IS NULL OR r.created_at IS NULL OR r.updated_at IS NULL OR r.status IS NULL
                OR r.amount_eur + r.discount_eur + r.net_amount_eur IS NULL END, 'null_required', NULL),
        if(r.customer_id IS NOT NULL AND c.row_key IS NULL, 'orphan_customer', NULL),
        if(r.order_id IS NOT NULL AND o.row_key IS NULL, 'orphan_order', NULL),
        if(r.status NOT IN ('paid', 'shipped', 'cancelled', 'refunded')
            OR r.event_type NOT IN ('view_product', 'add_to_cart', 'checkout_started', 'purchase'),
            'unknown_value', NULL),
        if(r.net_amount_eur != r.amount_eur - r.discount_eur, 'net_mismatch', NULL),
        if(r.amount_eur IS NOT NULL AND (r.discount_eur < 0 OR r.discount_eur > r.amount_eur), 'bad_discount', NULL)
    ]) AS check_name
    FROM warehouse_states r
    LEFT JOIN warehouse_states c
        ON c.table_name = 'dim_customer' AND c.state_no = r.state_no AND c.customer_id = r.customer_id
    LEFT JOIN warehouse_states o ON o.table_name = 'fct_order' AND o.state_no = r.state_no AND o.order_id = r.order_id
), runs AS (
    SELECT table_name, check_name, row_key, min(state_no) AS first_state, max(state_no) AS last_state
    FROM (
        SELECT *, state_no - row_number() OVER (PARTITION BY table_name, check_name, row_key ORDER BY state_no) AS run
        FROM violations WHERE check_name IS NOT NULL
    )
    GROUP BY table_name, check_name, row_key, run
)
SELECT table_name, check_name, row_key,
    row_number() OVER (PARTITION BY table_name, check_name, row_key ORDER BY first_state) AS incident_no,
    opened.state_date AS opened_on, closed.state_date AS closed_on
FROM runs
JOIN load_dates opened ON opened.state_no = first_state
LEFT JOIN load_dates closed ON closed.state_no = last_state + 1
