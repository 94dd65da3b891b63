SELECT o.*, c.customer_id IS NOT NULL AS customer_known, country, email, is_active
FROM load_orders o LEFT JOIN load_customers c ON c.customer_id = o.customer_id
