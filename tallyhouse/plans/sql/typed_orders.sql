-- Every order row parsed and converted. "fault" is the first broken rule of those after the orphan test.
WITH typed AS (
    SELECT origin, seq, batch_date, file_id, record_no, note,
        o.id AS order_id, c.id AS customer_id, t.instant AS created_at, u.instant AS updated_at, s.lower_text AS status,
        a.number AS amount, d.number AS discount, y.upper_text AS currency,
        concat_ws(',',
            if(o.raw IS NOT NULL AND o.id IS NULL, 'order_id', NULL),
            if(c.raw IS NOT NULL AND c.id IS NULL, 'customer_id', NULL),
            if(t.raw IS NOT NULL AND t.instant IS NULL, 'created_at', NULL),
            if(u.raw IS NOT NULL AND u.instant IS NULL, 'updated_at', NULL),
            if(a.raw IS NOT NULL AND a.number IS NULL, 'amount', NULL),
            if(d.raw IS NOT NULL AND d.number IS NULL, 'discount', NULL)
        ) AS junk_columns,
        [f.amount, f.discount] AS money_text
    FROM raw_orders f
    LEFT JOIN parsed_values o ON o.raw = f.order_id
    LEFT JOIN parsed_values c ON c.raw = f.customer_id
    LEFT JOIN parsed_values t ON t.raw = f.created_at
    LEFT JOIN parsed_values u ON u.raw = f.updated_at
    LEFT JOIN parsed_values s ON s.raw = f.status
    LEFT JOIN parsed_values a ON a.raw = f.amount
    LEFT JOIN parsed_values d ON d.raw = f.discount
    LEFT JOIN parsed_values y ON y.raw = f.currency
), rated AS (
    SELECT *, CASE currency WHEN 'EUR' THEN 1.0::DOUBLE WHEN 'PLN' THEN 0.23::DOUBLE END AS rate FROM typed
)
SELECT *,
    TRY_CAST(round_even(amount * rate * 100, 0) / 100 AS DECIMAL(14, 2)) AS amount_eur,
    TRY_CAST(round_even(discount * rate * 100, 0) / 100 AS DECIMAL(14, 2)) AS discount_eur,
    TRY_CAST(amount_eur - discount_eur AS DECIMAL(14, 2)) AS net_amount_eur,
    CASE WHEN order_id IS NULL THEN 'invalid_order_id' WHEN customer_id IS NULL
        THEN 'invalid_customer_id' END AS id_fault,
    CASE WHEN created_at IS NULL THEN 'invalid_created_at'
         WHEN updated_at IS NULL THEN 'invalid_updated_at'
         WHEN (status IN ('paid', 'shipped', 'cancelled', 'refunded')) IS NOT TRUE THEN 'invalid_status'
         WHEN (amount > 0) IS NOT TRUE THEN 'invalid_amount'
         WHEN (discount BETWEEN 0 AND amount) IS NOT TRUE THEN 'invalid_discount'
         WHEN rate IS NULL THEN 'invalid_currency' END AS fault
FROM rated
