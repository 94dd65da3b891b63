WITH picked AS (
    SELECT r.file_id, r.batch_date, r.record_no, len(r.fields) > len(h.fields) AS malformed,
        [
            r.fields[list_position(h.fields, name)]
            FOR name IN ['order_id', 'customer_id', 'created_at', 'updated_at', 'status', 'amount', 'discount',
                'currency', 'note']
        ] AS found,
        (SELECT list(token) FROM missing_tokens) AS tokens
    FROM file_fields r JOIN file_fields h ON h.file_id = r.file_id AND h.record_no = 0 AND r.record_no > 0
)
SELECT file_id, batch_date, record_no, v[1] AS order_id, v[2] AS customer_id, v[3] AS created_at, v[4] AS updated_at,
    v[5] AS status, v[6] AS amount, v[7] AS discount, v[8] AS currency, v[9] AS note, malformed
FROM (SELECT *, [if(malformed OR list_contains(tokens, x), NULL, x) FOR x IN found] AS v FROM picked)
