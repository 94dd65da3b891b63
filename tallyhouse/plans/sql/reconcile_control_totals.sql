WITH documents AS (
    SELECT delivery_id, CASE WHEN json_valid(body) THEN body::JSON -> '$.raw_rows' END AS counts FROM control_totals
), entries AS (
    SELECT delivery_id, unnest(json_keys(counts)) AS file_name, unnest(counts -> '$.*') AS stated,
        generate_subscripts(json_keys(counts), 1) AS place
    FROM documents WHERE json_type(counts) = 'OBJECT'
), readable AS (
    SELECT delivery_id FROM documents WHERE json_type(counts) = 'OBJECT'
    EXCEPT SELECT delivery_id FROM entries WHERE NOT regexp_full_match(coalesce(stated::VARCHAR, ''), '-?\d+(\.0+)?')
), listed AS (
    SELECT delivery_id, file_name, arg_max(stated, place)::BIGINT AS expected_rows
    FROM entries SEMI JOIN readable USING (delivery_id) GROUP BY ALL
), counted AS (
    SELECT delivery_id, 'customers.csv' AS file_name, count(*) AS n FROM customer_feed GROUP BY ALL
    UNION ALL SELECT delivery_id, 'orders.csv', count(*) FROM order_feed GROUP BY ALL
    UNION ALL SELECT delivery_id, 'events.csv', count(*) FROM event_feed GROUP BY ALL
)
SELECT delivery_id, file_name, expected_rows, coalesce(n, 0) AS actual_rows, actual_rows - expected_rows AS difference,
    CASE WHEN difference = 0 THEN 'match' WHEN difference != 0 THEN 'mismatch'
         WHEN delivery_id IN (SELECT delivery_id FROM readable) THEN 'not_listed' ELSE 'no_control' END AS verdict
FROM listed FULL JOIN counted USING (delivery_id, file_name)
