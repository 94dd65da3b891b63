SELECT order_id,
    CASE WHEN s.order_id IS NULL THEN 'insert' WHEN c.updated_at > s.updated_at THEN 'update'
         WHEN c.updated_at = s.updated_at THEN 'keep_same_version' WHEN c.updated_at < s.updated_at
             THEN 'keep_newer_stored'
         ELSE 'keep_null_version' END AS action,
    c.updated_at AS incoming_updated_at, s.updated_at AS stored_updated_at,
    if(action = 'insert', NULL, (c.customer_id, c.created_at, c.status, c.amount_eur, c.discount_eur, c.net_amount_eur)
        IS DISTINCT FROM (s.customer_id, s.created_at, s.status, s.amount_eur, s.discount_eur, s.net_amount_eur))
            AS content_differs,
    if(action IN ('insert', 'update'), c.net_amount_eur - coalesce(s.net_amount_eur, 0), 0)::DECIMAL(15, 2)
        AS net_change_eur
FROM clean_orders c LEFT JOIN fct_order s USING (order_id)
