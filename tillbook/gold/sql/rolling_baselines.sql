-- Each month beside the means of up to three rows before it.
-- uses: monthly_cash_flow
SELECT business_id, month_key, cash_revenue, total_expenses, month_end_balance,
       round((sum(cash_revenue) OVER earlier * 1000)::bigint // count(*) OVER earlier * 0.001, 2)
           AS avg_3m_revenue,
       round((sum(total_expenses) OVER earlier * 1000)::bigint // count(*) OVER earlier * 0.001, 2)
           AS avg_3m_expenses,
       round((sum(month_end_balance) OVER earlier * 1000)::bigint // count(*) OVER earlier * 0.001, 2)
           AS avg_3m_balance,
       row_number() OVER earlier AS month_number
FROM monthly_cash_flow
WINDOW earlier AS (PARTITION BY business_id ORDER BY month_key NULLS FIRST ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
