-- Till revenue against banked revenue.
-- uses: fact_sales, monthly_checking
WITH months AS (
    SELECT business_id, month_key, coalesce(takings, 0) AS pos_revenue, coalesce(cash_revenue, 0) AS bank_revenue,
           bank_revenue - pos_revenue AS difference
    FROM (SELECT business_id, month_key, sum(revenue) AS takings FROM fact_sales GROUP BY ALL)
    FULL JOIN monthly_checking USING (business_id, month_key)
)
SELECT *, round(((difference * 1000000)::hugeint
                 // nullif(greatest(pos_revenue, 0) * 100, 0)::bigint)::decimal(30) * 0.01, 1)::double
           AS difference_pct,
       sum(difference) OVER (PARTITION BY business_id ORDER BY month_key) AS running_difference
FROM months
WHERE month_key IS NOT NULL
