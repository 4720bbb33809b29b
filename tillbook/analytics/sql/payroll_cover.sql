-- Each pay day's wages against the money in both bank accounts the evening before.
-- uses: clean_payroll, fact_transactions
WITH pay_days AS (
    SELECT business_id, pay_date, count(*) AS payments, coalesce(sum(amount), 0) AS wages
    FROM clean_payroll
    WHERE pay_date IS NOT NULL
    GROUP BY ALL
), closing AS (
    SELECT business_id, account_key, date, list(balance ORDER BY transaction_id NULLS FIRST)[-1] AS balance
    FROM fact_transactions
    WHERE date IS NOT NULL AND balance IS NOT NULL
    GROUP BY ALL
), covered AS (
    SELECT pay_days.*, list_sum([bank.balance, payer.balance]) AS cash_before
    FROM pay_days
    ASOF LEFT JOIN (FROM closing WHERE account_key = 1) bank
        ON pay_days.business_id = bank.business_id AND pay_date > bank.date
    ASOF LEFT JOIN (FROM closing WHERE account_key = 2) payer
        ON pay_days.business_id = payer.business_id AND pay_date > payer.date
)
SELECT *, CASE WHEN wages > 0 THEN round((cash_before * 1000000)::bigint // (wages * 100)::bigint * 0.01, 1)::double
          END AS cover_pct,
       CASE WHEN cash_before IS NOT NULL THEN greatest(wages - greatest(cash_before, 0), 0) END AS shortfall
FROM covered
