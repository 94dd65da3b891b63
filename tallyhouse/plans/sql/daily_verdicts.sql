-- Every raw row, with its reason if it is among its date's rejects.
SELECT 'customers' AS feed, batch_date, reject_reason FROM tagged_customers
UNION ALL
SELECT 'orders', r.batch_date, n.reason_on_its_date FROM order_rows r LEFT JOIN daily_orders n USING (seq)
UNION ALL
SELECT 'events', batch_date, if(seq = first_copy_of_date, reject_reason, NULL) FROM tagged_events
