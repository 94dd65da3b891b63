SELECT * FROM clean_events JOIN (
    SELECT event_id, count(DISTINCT first_copy) AS variants, count(*) AS copies FROM tagged_events
    WHERE reject_reason IS NULL GROUP BY ALL
) USING (event_id)
