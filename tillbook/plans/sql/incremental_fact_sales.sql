-- The sales fact with products numbered by the load that first brought them.
-- uses: fact_sales
WITH product_keys AS (
    SELECT product_id, row_number() OVER (ORDER BY min(received_at) >= '2023-07-01', product_id) AS lasting_key
    FROM pos_transactions
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT fact_sales.* REPLACE (lasting_key AS product_key) FROM fact_sales LEFT JOIN product_keys USING (product_id)
