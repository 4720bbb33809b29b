-- Totals by year, with growth on the row before.
-- uses: fact_monthly_summary
WITH years AS (
    SELECT business_id, calendar_year, sum(cash_revenue) AS total_revenue, sum(total_expenses) AS total_expenses,
           sum(net_cash_flow) AS total_net_cash_flow,
           round(sum((payroll_pct_of_revenue * 100)::bigint)::bigint // count(payroll_pct_of_revenue) * 0.01, 1)::double
               AS avg_payroll_pct_of_revenue,
           lag(total_revenue) OVER (PARTITION BY business_id ORDER BY calendar_year NULLS FIRST) AS earlier
    FROM fact_monthly_summary
    GROUP BY business_id, calendar_year
)
SELECT * EXCLUDE (earlier),
       round((((total_revenue - earlier) * 1000000)::hugeint
              // nullif(earlier * 100, 0)::bigint)::decimal(30) * 0.01, 1)::double
           AS revenue_growth_pct_vs_prior_year
FROM years
