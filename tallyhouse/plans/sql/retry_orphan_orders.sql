SELECT order_id, batch_date AS held_on, customer_id, net_amount_eur, arrived_on AS released_on,
    (arrived_on - batch_date)::INTEGER AS wait_days
FROM daily_orders
WHERE reason_on_its_date = 'orphan_customer_id' AND fault IS NULL
