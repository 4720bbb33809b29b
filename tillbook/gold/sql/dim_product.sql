-- Each description of each product with its mean price, keyed by the rank of its id.
-- uses: clean_sales
SELECT product_id, product_category, product_type, product_detail,
       round((sum(unit_price) * 1000)::bigint // count(unit_price) * 0.001, 2) AS standard_unit_price,
       dense_rank() OVER (ORDER BY product_id NULLS FIRST) AS product_key
FROM clean_sales
GROUP BY 1, 2, 3, 4
