SELECT c.*, if(d.customer_id IS NULL, TIMESTAMPTZ '2026-07-15 00:00:00+00', d.loaded_at) AS loaded_at
FROM clean_customers c LEFT JOIN dim_customer d ON d.customer_id = c.customer_id
UNION ALL
SELECT * FROM dim_customer ANTI JOIN clean_customers USING (customer_id)
