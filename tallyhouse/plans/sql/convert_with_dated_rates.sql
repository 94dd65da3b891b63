WITH rated AS (
    SELECT order_id, o.currency, amount, valid_from AS rate_date,
        if(o.currency = 'EUR', 1.0::DOUBLE, r.eur_rate) AS eur_rate
    FROM newest_orders o
    LEFT JOIN fx_rates r ON r.currency = o.currency AND r.currency != 'EUR' AND r.eur_rate > 0 AND isfinite(r.eur_rate)
        AND r.valid_from <= created_at::DATE
    WHERE order_id IS NOT NULL AND created_at IS NOT NULL AND amount IS NOT NULL AND o.currency IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY valid_from DESC, rate_id DESC) = 1
)
SELECT *, TRY_CAST(round_even(amount * eur_rate * 100, 0) / 100 AS DECIMAL(14, 2)) AS amount_eur FROM rated
