-- All sales with their keys.
-- uses: clean_sales, dim_product
SELECT transaction_id, CASE WHEN year IN (2022, 2023) THEN strftime(transaction_date, '%Y%m%d')::int END AS date_key,
       transaction_date AS date, strftime(transaction_date, '%Y-%m') AS month_key, product_key, product_id,
       product_category, product_type, product_detail, transaction_qty, unit_price, revenue, hour, business_id
FROM clean_sales LEFT JOIN (SELECT DISTINCT product_id, product_key FROM dim_product) USING (product_id)
