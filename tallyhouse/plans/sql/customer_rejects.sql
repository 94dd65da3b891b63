SELECT * FROM tagged_customers WHERE reject_reason IS NOT NULL
