-- Cash flow, baselines and flags by month.
-- uses: monthly_cash_flow, rolling_baselines, classify_shortage
SELECT flow.*, avg_3m_revenue, avg_3m_expenses, avg_3m_balance, month_number,
       shortage_flag, shortage_severity, needs_ai_suggestion
FROM monthly_cash_flow flow
JOIN rolling_baselines means
  ON means.business_id = flow.business_id AND means.month_key IS NOT DISTINCT FROM flow.month_key
JOIN classify_shortage flags
  ON flags.business_id = flow.business_id AND flags.month_key IS NOT DISTINCT FROM flow.month_key
