-- The clean orders that one load inserts or replaces.
SELECT c.* EXCLUDE (amount, discount, currency), TIMESTAMPTZ '2026-07-15 00:00:00+00' AS loaded_at
FROM clean_orders c LEFT JOIN fct_order s ON s.order_id = c.order_id
WHERE s.order_id IS NULL OR c.updated_at > s.updated_at
