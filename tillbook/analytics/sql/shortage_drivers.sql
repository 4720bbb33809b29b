-- Revenue and costs of flagged months against their baselines.
-- uses: fact_monthly_summary
WITH lines AS (
    SELECT *, round((sum(amount) OVER earlier * 1000)::bigint // count(*) OVER earlier * 0.001, 2) AS baseline
    FROM fact_monthly_summary
    UNPIVOT (amount FOR driver IN (cash_revenue, cogs_expense, operating_expense, total_payroll, total_cc_spend))
    WINDOW earlier AS (PARTITION BY business_id, driver ORDER BY month_number ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT business_id, month_key, shortage_flag, driver, amount, baseline,
       if(driver = 'cash_revenue', amount - baseline, baseline - amount) AS cash_impact,
       row_number() OVER (PARTITION BY business_id, month_key ORDER BY cash_impact, driver) AS driver_rank
FROM lines
WHERE needs_ai_suggestion AND month_number > 1
