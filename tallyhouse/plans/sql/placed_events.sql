SELECT *, event_ts::DATE AS dt FROM fct_event WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
