SELECT * FROM applied_orders
UNION ALL
SELECT * FROM fct_order ANTI JOIN applied_orders USING (order_id)
