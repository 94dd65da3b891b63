WITH members AS (
    SELECT customer_id, date_trunc('month', signup_ts)::DATE AS cohort_month FROM dim_customer
    WHERE signup_ts IS NOT NULL
), grid AS (
    SELECT cohort_month, count(*) AS cohort_size,
        unnest(range(date_diff('month', cohort_month, (SELECT max(created_at)::DATE FROM fct_order)) + 1))::INTEGER
            AS month_offset
    FROM members GROUP BY cohort_month
), paid AS (
    SELECT customer_id, cohort_month, date_diff('month', cohort_month, created_at::DATE) AS month_offset, net_amount_eur
    FROM fct_order JOIN members USING (customer_id) WHERE status = 'paid'
)
SELECT cohort_month, grid.month_offset, cohort_size, count(DISTINCT customer_id) AS buyers,
    coalesce(sum(net_amount_eur), 0)::DECIMAL(20, 2) AS net_revenue_eur, buyers / cohort_size AS retention
FROM grid LEFT JOIN paid USING (cohort_month, month_offset)
GROUP BY cohort_month, grid.month_offset, cohort_size
