-- Each month with its change on the row before.
-- uses: fact_monthly_summary
WITH months AS (
    SELECT *, lag(cash_revenue) OVER in_time AS earned, lag(total_expenses) OVER in_time AS spent
    FROM fact_monthly_summary
    WINDOW in_time AS (PARTITION BY business_id ORDER BY month_key NULLS FIRST)
)
SELECT business_id, month_key, calendar_year, quarter, cash_revenue AS revenue, total_expenses, net_cash_flow,
       month_end_balance AS closing_balance,
       round((((cash_revenue - earned) * 1000000)::hugeint
              // nullif(earned * 100, 0)::bigint)::decimal(30) * 0.01, 1)::double
           AS revenue_mom_change_pct,
       round((((total_expenses - spent) * 1000000)::hugeint
              // nullif(spent * 100, 0)::bigint)::decimal(30) * 0.01, 1)::double
           AS expenses_mom_change_pct
FROM months
