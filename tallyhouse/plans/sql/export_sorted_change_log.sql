SELECT seq, row_number() OVER (ORDER BY order_id NULLS FIRST, updated_at NULLS FIRST, seq) AS position, order_id,
    updated_at, status,
    row_number() OVER (PARTITION BY order_id ORDER BY updated_at NULLS FIRST, seq) AS version_no,
    version_no = count(*) OVER (PARTITION BY order_id) AS is_last
FROM order_rows
