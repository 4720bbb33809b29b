-- The five best-selling products of each business and quarter.
-- uses: fact_sales
WITH products AS (
    SELECT business_id, year(date) AS calendar_year, quarter(date) AS quarter, product_id,
           sum(revenue) AS total_revenue, sum(transaction_qty)::bigint AS total_units_sold
    FROM fact_sales
    WHERE date IS NOT NULL AND product_id IS NOT NULL AND revenue IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (period ORDER BY total_revenue DESC, product_id) AS product_rank,
           greatest(sum(total_revenue) OVER period, 0) AS whole
    FROM products
    WINDOW period AS (PARTITION BY business_id, calendar_year, quarter)
)
SELECT business_id, calendar_year, quarter, product_rank, product_id, total_revenue, total_units_sold,
       round(((total_revenue * 1000000)::hugeint
              // nullif(whole * 100, 0)::bigint)::decimal(30) * 0.01, 1)::double AS revenue_share_pct
FROM ranked
WHERE product_rank <= 5
