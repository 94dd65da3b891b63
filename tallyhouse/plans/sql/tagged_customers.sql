SELECT seq, batch_date, i.id AS customer_id, s.instant AS signup_ts, c.upper_text AS country, e.lower_text AS email,
    a.flag AS is_active,
    CASE WHEN i.id IS NULL THEN 'invalid_customer_id' WHEN s.instant IS NULL
        THEN 'invalid_signup_ts' END AS reject_reason
FROM customer_feed f
LEFT JOIN parsed_values i ON i.raw = f.customer_id
LEFT JOIN parsed_values s ON s.raw = f.signup_ts
LEFT JOIN parsed_values c ON c.raw = f.country
LEFT JOIN parsed_values e ON e.raw = f.email
LEFT JOIN parsed_values a ON a.raw = f.is_active
