SELECT c.*, if(e.event_id IS NULL, TIMESTAMPTZ '2026-07-15 00:00:00+00', e.loaded_at) AS loaded_at
FROM clean_events c LEFT JOIN fct_event e ON e.event_id = c.event_id
UNION ALL
SELECT * FROM fct_event ANTI JOIN clean_events USING (event_id)
