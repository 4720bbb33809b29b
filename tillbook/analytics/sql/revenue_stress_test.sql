-- Cash and flags with revenue cut by 10, 25 and 50 percent.
-- uses: fact_monthly_summary
WITH losses AS (
    SELECT *, round(cash_revenue * cut_pct * 0.01, 2) AS loss
    FROM (SELECT * EXCLUDE (avg_3m_revenue), unnest([10, 25, 50]) AS cut_pct FROM fact_monthly_summary)
), stressed AS (
    SELECT *, cash_revenue - loss AS stressed_revenue, net_cash_flow - loss AS stressed_net_cash_flow,
           month_end_balance - sum(loss) OVER (PARTITION BY business_id, cut_pct ORDER BY month_number)
               AS stressed_balance,
           round((sum(cash_revenue - loss) OVER earlier * 1000)::bigint // count(*) OVER earlier * 0.001, 2)
               AS avg_3m_revenue
    FROM losses
    WINDOW earlier AS (PARTITION BY business_id, cut_pct ORDER BY month_number ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT business_id, cut_pct, month_key, stressed_revenue, stressed_net_cash_flow, stressed_balance,
       CASE WHEN stressed_net_cash_flow < 0 THEN 'CRITICAL'
            WHEN month_number < 4 THEN 'STARTUP_PERIOD'
            WHEN 2 * stressed_balance < 3 * avg_3m_expenses THEN 'WARNING'
            WHEN 5 * total_expenses > 6 * avg_3m_expenses THEN 'EXPENSE_SPIKE'
            WHEN 5 * stressed_revenue < 4 * avg_3m_revenue THEN 'INCOME_DROP'
            ELSE 'HEALTHY' END AS stressed_flag,
       shortage_flag AS actual_flag
FROM stressed
