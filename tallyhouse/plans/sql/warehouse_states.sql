-- The whole tables as stored, which is the state without a date, and after each date.
SELECT state_no, state_date, v.* EXCLUDE (batch_date, replaced_on)
FROM load_dates JOIN row_versions v
    ON (v.batch_date IS NULL OR v.batch_date <= state_date) AND (replaced_on <= state_date) IS NOT TRUE
