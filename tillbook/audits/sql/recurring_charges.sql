-- Vendors that charge about monthly.
-- uses: card_charges
WITH days AS (
    SELECT business_id, vendor, date, sum(amount) AS charged,
           date - lag(date) OVER (PARTITION BY business_id, vendor ORDER BY date) AS gap
    FROM card_charges
    GROUP BY business_id, vendor, date
)
SELECT business_id, vendor, count(*) AS charge_days, min(date) AS first_date, max(date) AS last_date,
       first(charged ORDER BY date) AS first_amount, last(charged ORDER BY date) AS last_amount,
       sum(charged) AS total_spend, (last_date + INTERVAL 1 MONTH)::date AS next_due
FROM days
GROUP BY business_id, vendor
HAVING count(*) >= 4 AND 4 * count(*) FILTER (gap BETWEEN 26 AND 35) >= 3 * count(gap)
