-- Average takings by weekday and time of day.
-- uses: fact_sales, dayparts
WITH sales AS (
    SELECT *, dayname(date) AS day_name, coalesce(daypart, 'Other') AS time_of_day,
           count(DISTINCT date) OVER (PARTITION BY business_id, dayname(date)) AS trading_days
    FROM fact_sales LEFT JOIN dayparts USING (hour)
    WHERE date IS NOT NULL
)
SELECT business_id, day_name, day_name IN ('Saturday', 'Sunday') AS is_weekend, time_of_day,
       count(*) AS num_transactions, coalesce(sum(revenue), 0) AS total_revenue, trading_days,
       round((total_revenue * 1000)::bigint // trading_days * 0.001, 2) AS avg_daily_revenue
FROM sales
GROUP BY business_id, day_name, time_of_day, trading_days
