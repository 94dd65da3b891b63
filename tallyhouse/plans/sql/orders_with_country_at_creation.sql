SELECT order_id, o.customer_id, created_at::DATE AS dt, net_amount_eur,
    past.version_no, past.country AS country_then, past.is_active AS active_then, present.country AS country_now
FROM clean_orders o
JOIN customer_history present ON present.customer_id = o.customer_id AND present.valid_to IS NULL
LEFT JOIN customer_history past ON past.customer_id = o.customer_id
    AND coalesce(past.valid_from <= created_at::DATE, true) AND coalesce(past.valid_to > created_at::DATE, true)
