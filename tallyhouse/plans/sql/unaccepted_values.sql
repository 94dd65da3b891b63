WITH seen AS (
    SELECT 'status' AS column_name, status AS bad_value, batch_date,
        ['cancelled', 'paid', 'refunded', 'shipped'] AS accepted FROM order_rows
    UNION ALL SELECT 'currency', currency, batch_date, ['EUR', 'PLN'] FROM order_rows
    UNION ALL SELECT 'event_type', event_type, batch_date,
        ['add_to_cart', 'checkout_started', 'purchase', 'view_product'] FROM tagged_events
), tallied AS (
    SELECT column_name, bad_value, count(*) AS row_count, min(batch_date) AS first_batch_date,
        max(batch_date) AS last_batch_date,
        -- Distances are in bytes here, and no accepted value has a character beyond ASCII.
        list_min([{edits: levenshtein(regexp_replace(bad_value, '[^\x00-\x7f]', '?', 'g'), w), word: w}
            FOR w IN any_value(accepted)]) AS best
    FROM seen WHERE list_contains(accepted, bad_value) IS NOT TRUE GROUP BY column_name, bad_value
)
SELECT * EXCLUDE (best), if(best.edits <= 2, best.word, NULL) AS suggestion FROM tallied
