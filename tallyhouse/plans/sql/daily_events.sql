-- Each date's clean events.
SELECT * FROM tagged_events
WHERE seq = first_copy_of_date AND reject_reason IS NULL
QUALIFY seq = max(seq) OVER (PARTITION BY batch_date, event_id)
