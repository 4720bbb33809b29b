-- The lines that cover one of 50 evenly spaced points along each business's money.
-- uses: fact_transactions
WITH lines AS (
    SELECT *, sum(abs(amount)) OVER (PARTITION BY business_id ORDER BY account_key, transaction_id NULLS FIRST) AS upto,
           sum(abs(amount)) OVER (PARTITION BY business_id) AS population_total
    FROM fact_transactions
    WHERE amount <> 0
)
SELECT business_id, account_key, transaction_id, date, amount, count(*) AS hits, population_total
FROM (SELECT *, (2 * unnest(generate_series(1, 50)) - 1) * population_total AS point FROM lines)
WHERE point > 100 * (upto - abs(amount)) AND point <= 100 * upto
GROUP BY ALL
