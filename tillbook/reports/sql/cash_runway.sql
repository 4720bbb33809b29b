-- The closing balance in months of usual expenses.
-- uses: fact_monthly_summary
SELECT business_id, month_key, month_end_balance AS closing_balance, avg_3m_expenses,
       CASE WHEN avg_3m_expenses > 0
            THEN round((month_end_balance * 10000)::bigint // (avg_3m_expenses * 100)::bigint * 0.01, 1)::double
       END AS runway_months
FROM fact_monthly_summary
