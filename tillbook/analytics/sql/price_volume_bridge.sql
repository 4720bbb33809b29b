-- The change in revenue from 2022 to 2023, split by cause.
-- uses: fact_sales
WITH products AS (
    SELECT business_id, product_id,
           sum(if(year(date) = 2022, transaction_qty, 0))::bigint AS q0, sum(if(year(date) = 2022, revenue, 0)) AS r0,
           sum(if(year(date) = 2023, transaction_qty, 0))::bigint AS q1, sum(if(year(date) = 2023, revenue, 0)) AS r1,
           CASE WHEN q0 > 0 AND q1 > 0 THEN round(((r1 * q0 - q1 * r0) * 1000)::bigint // q0 * 0.001, 2) END AS price
    FROM fact_sales
    WHERE product_id IS NOT NULL AND revenue IS NOT NULL AND year(date) IN (2022, 2023)
    GROUP BY business_id, product_id
)
SELECT business_id, sum(r0) AS base_revenue, sum(r1) AS later_revenue, coalesce(sum(price), 0) AS price_effect,
       coalesce(sum(r1 - r0 - price), 0) AS volume_effect, sum(if(price IS NULL, r1 - r0, 0)) AS range_effect
FROM products
GROUP BY business_id
