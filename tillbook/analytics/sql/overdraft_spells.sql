-- Runs of overdrawn days.
-- uses: daily_cash_position
WITH days AS (
    SELECT *, max(date) OVER (PARTITION BY business_id) AS last_day,
           count(*) FILTER (coalesce(main_balance, 0) >= 0) OVER (PARTITION BY business_id ORDER BY date) AS good_days
    FROM daily_cash_position
)
SELECT business_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
       min(main_balance) AS lowest_balance, first(date ORDER BY main_balance, date) AS lowest_date,
       end_date = last_day AS is_open
FROM days
WHERE main_balance < 0
GROUP BY business_id, good_days, last_day
