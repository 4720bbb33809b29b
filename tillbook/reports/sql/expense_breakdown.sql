-- The four kinds of expense and their shares.
-- uses: fact_monthly_summary
SELECT business_id, month_key, cogs_expense AS cogs, operating_expense, total_payroll AS payroll,
       total_cc_spend AS credit_card_spend, total_expenses,
       round(((payroll * 1000000)::hugeint
              // nullif(spent * 100, 0)::bigint)::decimal(30) * 0.01, 1)::double AS payroll_pct,
       round(((cogs * 1000000)::hugeint // nullif(spent * 100, 0)::bigint)::decimal(30) * 0.01, 1)::double AS cogs_pct,
       round(((credit_card_spend * 1000000)::hugeint // nullif(spent * 100, 0)::bigint)::decimal(30) * 0.01, 1)::double
           AS credit_card_pct,
       round(((operating_expense * 1000000)::hugeint
              // nullif(spent * 100, 0)::bigint)::decimal(30) * 0.01, 1)::double AS operating_pct
FROM (SELECT *, total_expenses AS spent FROM fact_monthly_summary)
