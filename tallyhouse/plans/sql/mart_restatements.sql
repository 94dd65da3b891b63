SELECT created_at::DATE AS dt,
    count(*) FILTER (is_old AND status = 'paid') AS old_paid_orders,
    count(*) FILTER (NOT is_old AND status = 'paid') AS new_paid_orders,
    count(*) FILTER (is_old AND status = 'refunded') AS old_refunded_orders,
    count(*) FILTER (NOT is_old AND status = 'refunded') AS new_refunded_orders,
    coalesce(sum(net_amount_eur) FILTER (is_old AND status = 'paid'), 0)::DECIMAL(16, 2) AS old_net_revenue_eur,
    coalesce(sum(net_amount_eur) FILTER (NOT is_old AND status = 'paid'), 0)::DECIMAL(16, 2) AS new_net_revenue_eur,
    (new_net_revenue_eur - old_net_revenue_eur)::DECIMAL(17, 2) AS net_change_eur
FROM (SELECT *, true AS is_old FROM fct_order UNION ALL SELECT *, false FROM load_orders)
WHERE created_at IS NOT NULL
GROUP BY dt
HAVING bool_or(is_old) AND (old_paid_orders != new_paid_orders OR old_refunded_orders != new_refunded_orders
    OR net_change_eur != 0)
