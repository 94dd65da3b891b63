-- Order rows with their reason under each of the three meanings of a known customer.
WITH arrivals AS (
    SELECT customer_id, min(batch_date) AS arrived_on FROM tagged_customers WHERE reject_reason IS NULL GROUP BY ALL
)
SELECT o.*, arrived_on, d.customer_id IS NOT NULL AS is_stored,
    coalesce(id_fault, if(arrived_on IS NULL, 'orphan_customer_id', fault)) AS reject_reason,
    coalesce(id_fault, if(is_stored OR arrived_on IS NOT NULL, fault, 'orphan_customer_id')) AS reason_with_stored,
    coalesce(id_fault, if(is_stored OR arrived_on <= batch_date, fault, 'orphan_customer_id')) AS reason_on_its_date
FROM typed_orders o
LEFT JOIN arrivals a ON a.customer_id = o.customer_id
LEFT JOIN dim_customer d ON d.customer_id = o.customer_id
