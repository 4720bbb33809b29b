-- Control totals of the star schema.
-- uses: dim_categories, dim_employee, dim_product, fact_transactions, fact_monthly_summary, fact_sales, fact_payroll
SELECT 'dim_date' AS table_name, 730 AS row_count, NULL::decimal(18,2) AS control_total
UNION ALL SELECT 'dim_accounts', 3, NULL
UNION ALL SELECT 'dim_categories', count(*), NULL FROM dim_categories
UNION ALL SELECT 'dim_employee', count(*), NULL FROM dim_employee
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
UNION ALL SELECT 'fact_transactions', count(*), coalesce(sum(signed_amount), 0) FROM fact_transactions
UNION ALL SELECT 'fact_monthly_summary', count(*), coalesce(sum(net_cash_flow), 0) FROM fact_monthly_summary
UNION ALL SELECT 'fact_sales', count(*), coalesce(sum(revenue), 0) FROM fact_sales
UNION ALL SELECT 'fact_payroll', count(*), coalesce(sum(total_paid), 0) FROM fact_payroll
