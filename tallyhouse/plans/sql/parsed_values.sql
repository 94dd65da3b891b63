-- Every distinct delivered text that isn't missing, read in each of the possible ways.
WITH delivered AS (
    SELECT unnest([customer_id, signup_ts, country, email, is_active]) AS raw FROM customer_feed
    UNION SELECT unnest([order_id, customer_id, created_at, updated_at, status, amount, discount, currency])
        FROM raw_orders
    UNION SELECT unnest([event_id, customer_id, event_ts, event_type, order_id, source]) FROM event_feed
), stripped AS (
    SELECT raw, trim(raw, (
        SELECT string_agg(chr(code::INTEGER), '')
        FROM unnest(range(9, 14) || range(28, 33) || range(8192, 8203) || [133, 160, 5760, 8232, 8233, 8239, 8287,
            12288]) codes(code)
    )) AS text
    FROM delivered
    WHERE raw NOT IN (SELECT token FROM missing_tokens)
), taken_apart AS (
    SELECT *,
        regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
        regexp_extract(text, '^([+-]?)(\d*)\.?(\d*)[eE]?(.*)$', ['sign', 'whole', 'fraction', 'exponent']) AS n,
        regexp_extract(
            text,
            '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{1,6}))?)?'
                || '(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
            ['day', 'hh', 'mm', 'ss', 'fraction', 'sign', 'zone_hh', 'zone_mm']
        ) AS t
    FROM stripped
), measured AS (
    SELECT *,
        trim(n.whole || n.fraction, '0') AS digits,
        coalesce(TRY_CAST(n.exponent AS DOUBLE), 0) + length(n.whole) - length(rtrim(n.whole || n.fraction, '0'))
            AS zeros,
        ('0' || t.zone_hh)::INTEGER * 60 + ('0' || t.zone_mm)::INTEGER AS zone_minutes
    FROM taken_apart
)
SELECT raw, text,
    -- DuckDB maps case letter by letter, which misses the two that Unicode expands.
    upper(replace(text, 'ß', 'ss')) AS upper_text,
    lower(replace(text, 'İ', 'i' || chr(775))) AS lower_text,
    CASE WHEN NOT is_number THEN NULL WHEN digits = '' THEN 0
         WHEN zeros BETWEEN 0 AND 19 THEN TRY_CAST(n.sign || digits || repeat('0', zeros::INTEGER) AS BIGINT) END AS id,
    CASE WHEN is_number AND isfinite(TRY_CAST(text AS DOUBLE)) THEN text::DOUBLE END AS number,
    CASE WHEN t.day >= '0001' AND zone_minutes <= 1080 THEN (
        TRY_CAST(t.day AS DATE)
        + to_minutes(('0' || t.hh)::INTEGER * 60 + ('0' || t.mm)::INTEGER - if(t.sign = '-', -zone_minutes,
            zone_minutes))
        + to_microseconds(('0' || t.ss || rpad(t.fraction, 6, '0'))::BIGINT)
    )::TIMESTAMPTZ END AS instant,
    CASE lower(text) WHEN 'true' THEN true WHEN 'false' THEN false END AS flag
FROM measured
