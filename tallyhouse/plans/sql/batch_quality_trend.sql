WITH daily AS (
    SELECT feed, batch_date, count(*) AS raw_rows, count(reject_reason) AS rejected FROM daily_verdicts GROUP BY ALL
), commonest AS (
    SELECT feed, batch_date, reject_reason AS top_reason
    FROM daily_verdicts WHERE reject_reason IS NOT NULL GROUP BY feed, batch_date, reject_reason
    QUALIFY row_number() OVER (PARTITION BY feed, batch_date ORDER BY count(*) DESC, reject_reason) = 1
)
SELECT feed, batch_date, raw_rows, rejected, rejected / raw_rows AS reject_rate, top_reason,
    sum(rejected) OVER week / sum(raw_rows) OVER week AS baseline_rate,
    coalesce(rejected * sum(raw_rows) OVER week > 2 * raw_rows * sum(rejected) OVER week, false) AS alert
FROM daily LEFT JOIN commonest USING (feed, batch_date)
WINDOW week AS (PARTITION BY feed ORDER BY batch_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING
    AND INTERVAL 1 DAY PRECEDING)
