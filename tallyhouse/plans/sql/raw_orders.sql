-- Order text by origin: the feed, the feed with its decimal commas repaired, and the delivered files.
SELECT 'feed' AS origin, * FROM order_feed
UNION ALL BY NAME
SELECT 'repair' AS origin, * REPLACE (
    regexp_replace(amount, '^([\s\pZ\x0b\x1c-\x1f\x85]*\d+),(\d\d?[\s\pZ\x0b\x1c-\x1f\x85]*)$', '\1.\2') AS amount,
    regexp_replace(discount, '^([\s\pZ\x0b\x1c-\x1f\x85]*\d+),(\d\d?[\s\pZ\x0b\x1c-\x1f\x85]*)$', '\1.\2') AS discount
)
FROM order_feed
WHERE contains(amount, ',') OR contains(discount, ',')
UNION ALL BY NAME
SELECT 'file' AS origin, row_number() OVER (ORDER BY batch_date, file_id, record_no) AS seq, *
FROM file_records
WHERE NOT malformed
