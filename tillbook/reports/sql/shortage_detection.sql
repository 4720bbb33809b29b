-- Each month's flag with the figures and the words that explain it.
-- uses: fact_monthly_summary
WITH explanations (shortage_flag, flag_explanation) AS (VALUES
    ('CRITICAL', 'Net cash flow is negative - spent more than earned'),
    ('EXPENSE_SPIKE', 'Expenses are 20%+ above the 3-month average'),
    ('INCOME_DROP', 'Revenue dropped 20%+ below the 3-month average'),
    ('WARNING', 'Balance below 1.5x monthly expenses - low buffer'),
    ('STARTUP_PERIOD', 'Business is in its first 3 months - not enough history for a reliable baseline yet'),
    ('HEALTHY', 'No issues detected')
), months AS (
    SELECT *, greatest(avg_3m_revenue, 0) AS earned, greatest(avg_3m_expenses, 0) AS spent FROM fact_monthly_summary
)
SELECT business_id, month_key, shortage_flag, shortage_severity, cash_revenue AS monthly_income,
       total_expenses AS monthly_expenses, net_cash_flow, month_end_balance AS closing_balance,
       avg_3m_revenue AS avg_3m_income, avg_3m_expenses,
       round((((cash_revenue - earned) * 1000000)::hugeint
              // nullif(earned * 100, 0)::bigint)::decimal(30) * 0.01, 1)::double
           AS income_vs_avg_pct,
       round((((total_expenses - spent) * 1000000)::hugeint
              // nullif(spent * 100, 0)::bigint)::decimal(30) * 0.01, 1)::double
           AS expense_vs_avg_pct,
       needs_ai_suggestion, flag_explanation
FROM months JOIN explanations USING (shortage_flag)
