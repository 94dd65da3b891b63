WITH headers AS (
    SELECT f.file_id, coalesce(h.fields, []) AS header,
        ['order_id', 'customer_id', 'created_at', 'updated_at', 'status', 'amount', 'discount', 'currency'] AS declared
    FROM order_files f LEFT JOIN file_fields h ON h.file_id = f.file_id AND h.record_no = 0
), compared AS (
    SELECT *,
        [name FOR name IN declared IF NOT list_contains(header, name)] AS lacking,
        [name FOR name IN header IF NOT list_contains(declared, name)] AS extra,
        [list_position(header, name) FOR name IN declared IF list_contains(header, name)] AS places
    FROM headers
)
SELECT file_id, len(header)::INTEGER AS column_count,
    coalesce(array_to_string(lacking, ','), '') AS missing_columns,
    coalesce(array_to_string(extra, ','), '') AS extra_columns,
    places != list_sort(places) AS reordered, len(lacking) = 0 AS loadable
FROM compared
