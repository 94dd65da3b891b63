SELECT o.*, country FROM fct_order o LEFT JOIN dim_customer USING (customer_id)
