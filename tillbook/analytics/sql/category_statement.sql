-- Yearly money in and out by category, with subtotals.
-- uses: fact_transactions, dim_categories
SELECT business_id, year(date) AS calendar_year,
       CASE grouping(category_type, chart.category_name) WHEN 0 THEN 'category' WHEN 1 THEN 'type' ELSE 'total' END
           AS level,
       category_type, chart.category_name, sum(greatest(signed_amount, 0)) AS inflow,
       sum(greatest(-signed_amount, 0)) AS outflow, inflow - outflow AS net_flow, count(*) AS num_transactions
FROM fact_transactions JOIN dim_categories chart USING (category_key)
WHERE date IS NOT NULL
GROUP BY business_id, year(date), ROLLUP (category_type, chart.category_name)
