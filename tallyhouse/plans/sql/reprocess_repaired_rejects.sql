SELECT seq, r.order_id, o.reject_reason AS old_reason, r.reject_reason AS new_reason, r.amount, r.discount,
    if(r.reject_reason IS NULL, r.net_amount_eur, NULL) AS net_amount_eur
FROM newest_orders o JOIN tagged_orders r USING (seq)
WHERE o.reject_reason IS NOT NULL AND r.origin = 'repair' AND r.money_text IS DISTINCT FROM o.money_text
