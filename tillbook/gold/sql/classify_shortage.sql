-- Each month's shortage flag.
-- uses: rolling_baselines
SELECT business_id, month_key,
       CASE WHEN cash_revenue - total_expenses < 0 THEN 'CRITICAL'
            WHEN month_number < 4 THEN 'STARTUP_PERIOD'
            WHEN 2 * month_end_balance < 3 * avg_3m_expenses THEN 'WARNING'
            WHEN 5 * total_expenses > 6 * avg_3m_expenses THEN 'EXPENSE_SPIKE'
            WHEN 5 * cash_revenue < 4 * avg_3m_revenue THEN 'INCOME_DROP'
            ELSE 'HEALTHY' END AS shortage_flag,
       coalesce(list_position(['WARNING', 'INCOME_DROP', 'EXPENSE_SPIKE', 'CRITICAL'], shortage_flag), 0)
           AS shortage_severity,
       shortage_severity > 0 AS needs_ai_suggestion
FROM rolling_baselines
