-- Runs of flagged months.
-- uses: dated_months
WITH months AS (
    SELECT *, lead(serial) OVER in_time IS NOT DISTINCT FROM serial + 1 AS followed,
           serial - count(*) FILTER (needs_ai_suggestion) OVER in_time AS run
    FROM dated_months
    WINDOW in_time AS (PARTITION BY business_id ORDER BY serial)
)
SELECT business_id, min(month_key) AS start_month, max(month_key) AS end_month, count(*) AS months,
       last(shortage_flag ORDER BY shortage_severity) AS worst_flag, sum(net_cash_flow) AS total_net_cash_flow,
       min(month_end_balance) AS lowest_balance, last(followed ORDER BY serial) AS recovered
FROM months
WHERE needs_ai_suggestion
GROUP BY business_id, run
