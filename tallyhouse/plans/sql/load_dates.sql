SELECT row_number() OVER (ORDER BY batch_date NULLS FIRST) AS state_no, batch_date AS state_date
FROM (
    SELECT NULL::DATE AS batch_date
    UNION SELECT batch_date FROM customer_feed
    UNION SELECT batch_date FROM order_feed
    UNION SELECT batch_date FROM event_feed
)
