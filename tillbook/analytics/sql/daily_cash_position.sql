-- Each business's balances on every day.
-- uses: fact_transactions
WITH closing AS (
    SELECT business_id, account_key, date, list(balance ORDER BY transaction_id NULLS FIRST)[-1] AS balance
    FROM fact_transactions
    WHERE date IS NOT NULL AND balance IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT business_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::date AS date
    FROM closing
    GROUP BY business_id
)
SELECT business_id, days.date, bank.balance AS main_balance, wages.balance AS secondary_balance,
       card.balance AS card_balance,
       coalesce(main_balance, 0) + coalesce(secondary_balance, 0) - coalesce(card_balance, 0) AS net_cash
FROM (FROM days WHERE year(date) IN (2022, 2023)) days
ASOF LEFT JOIN (FROM closing WHERE account_key = 1) bank USING (business_id, date)
ASOF LEFT JOIN (FROM closing WHERE account_key = 2) wages USING (business_id, date)
ASOF LEFT JOIN (FROM closing WHERE account_key = 3) card USING (business_id, date)
