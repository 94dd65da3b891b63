WITH priced AS (
    SELECT * FROM orders_with_country WHERE amount_eur > 0
), quartiles AS (
    SELECT country, list(amount_eur ORDER BY amount_eur) AS amounts,
        amounts[(count(*) + 3) // 4] AS q1_eur, amounts[(3 * count(*) + 3) // 4] AS q3_eur
    FROM priced GROUP BY country
)
SELECT order_id, o.country, amount_eur, q1_eur, q3_eur, (q3_eur + 3 * (q3_eur - q1_eur))::DECIMAL(16, 2) AS fence_eur
FROM priced o JOIN quartiles q ON q.country IS NOT DISTINCT FROM o.country
WHERE amount_eur > fence_eur
