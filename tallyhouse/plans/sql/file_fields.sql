-- Each record of each delivered file as a list of unquoted fields; record 0 is the header.
WITH records AS (
    SELECT file_id, batch_date, unnest(found) AS record, generate_subscripts(found, 1) - 1 AS record_no
    FROM (
        SELECT *, regexp_extract_all(regexp_replace(content, '^\x{feff}', ''), '(?:"[^"]*"|[^"\r\n])+') AS found
        FROM order_files
    )
)
SELECT file_id, batch_date, record_no,
    [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS fields
FROM records
