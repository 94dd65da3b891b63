SELECT feed, outcome, sum(n)::BIGINT AS row_count
FROM (
    SELECT feed, unnest(['raw', if(outcome IN ('clean', 'rejected'), outcome, 'dropped'), reject_reason]) AS outcome,
        1 AS n
    FROM raw_row_lineage
    UNION ALL
    SELECT feed, unnest(['raw', 'clean', 'rejected', 'dropped']), 0
    FROM unnest(['customers', 'orders', 'events']) feeds(feed)
)
WHERE outcome IS NOT NULL
GROUP BY ALL
