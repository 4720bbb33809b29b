-- The summary of all businesses as one.
-- uses: monthly_cash_flow
WITH months AS (
    SELECT month_key, sum(COLUMNS(* EXCLUDE (business_id, month_key, payroll_pct_of_revenue, quarter, calendar_year)))
    FROM monthly_cash_flow
    GROUP BY month_key
)
SELECT *,
       CASE WHEN cash_revenue > 0
            THEN round(((total_payroll * 1000000)::hugeint
                        // nullif(cash_revenue * 100, 0)::bigint)::decimal(30) * 0.01, 1)::double
       END AS payroll_pct_of_revenue,
       (month_key[6:]::int + 2) // 3 AS quarter, month_key[:4]::int AS calendar_year,
       round((sum(cash_revenue) OVER earlier * 1000)::bigint // count(*) OVER earlier * 0.001, 2)
           AS avg_3m_revenue,
       round((sum(total_expenses) OVER earlier * 1000)::bigint // count(*) OVER earlier * 0.001, 2)
           AS avg_3m_expenses,
       round((sum(month_end_balance) OVER earlier * 1000)::bigint // count(*) OVER earlier * 0.001, 2)
           AS avg_3m_balance,
       row_number() OVER earlier AS month_number,
       CASE WHEN net_cash_flow < 0 THEN 'CRITICAL'
            WHEN month_number < 4 THEN 'STARTUP_PERIOD'
            WHEN 2 * month_end_balance < 3 * avg_3m_expenses THEN 'WARNING'
            WHEN 5 * total_expenses > 6 * avg_3m_expenses THEN 'EXPENSE_SPIKE'
            WHEN 5 * cash_revenue < 4 * avg_3m_revenue THEN 'INCOME_DROP'
            ELSE 'HEALTHY' END AS shortage_flag,
       coalesce(list_position(['WARNING', 'INCOME_DROP', 'EXPENSE_SPIKE', 'CRITICAL'], shortage_flag), 0)
           AS shortage_severity,
       shortage_severity > 0 AS needs_ai_suggestion
FROM months
WINDOW earlier AS (ORDER BY month_key NULLS FIRST ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
