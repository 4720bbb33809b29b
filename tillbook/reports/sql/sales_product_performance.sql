-- Sales by month, product type and hour.
-- uses: fact_sales, dayparts
SELECT business_id, month_key, product_category, product_type, sum(revenue) AS total_revenue,
       sum(transaction_qty)::bigint AS total_units_sold, count(transaction_id) AS num_transactions,
       round((sum(unit_price) * 1000)::bigint // count(unit_price) * 0.001, 2) AS avg_unit_price,
       hour, coalesce(daypart, 'Other') AS time_of_day
FROM fact_sales LEFT JOIN dayparts USING (hour)
GROUP BY ALL
