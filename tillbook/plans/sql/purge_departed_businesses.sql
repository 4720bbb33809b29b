-- The rows of all 19 tables before and after the businesses that fell silent are erased.
-- uses: clean_checking_main, clean_checking_secondary, clean_credit_card, clean_sales, clean_payroll
-- uses: fact_transactions, fact_monthly_summary, fact_sales, fact_payroll, silver_build, gold_build
WITH raw (table_name, business_id, received_at) AS (
    SELECT 'checking_main', business_id, received_at FROM checking_main
    UNION ALL SELECT 'checking_secondary', business_id, received_at FROM checking_secondary
    UNION ALL SELECT 'credit_card', business_id, received_at FROM credit_card
    UNION ALL SELECT 'pos_transactions', business_id, received_at FROM pos_transactions
    UNION ALL SELECT 'payroll_payments', business_id, received_at FROM payroll_payments
), active AS (
    SELECT business_id FROM raw WHERE received_at >= TIMESTAMP '2023-12-01'
), owned (layer, table_name, business_id) AS (
    SELECT 'bronze', table_name, business_id FROM raw
    UNION ALL SELECT 'silver', 'checking_main', business_id FROM clean_checking_main
    UNION ALL SELECT 'silver', 'checking_secondary', business_id FROM clean_checking_secondary
    UNION ALL SELECT 'silver', 'credit_card', business_id FROM clean_credit_card
    UNION ALL SELECT 'silver', 'pos_transactions', business_id FROM clean_sales
    UNION ALL SELECT 'silver', 'payroll_payments', business_id FROM clean_payroll
    UNION ALL SELECT 'gold', 'fact_transactions', business_id FROM fact_transactions
    UNION ALL SELECT 'gold', 'fact_monthly_summary', business_id FROM fact_monthly_summary
    UNION ALL SELECT 'gold', 'fact_sales', business_id FROM fact_sales
    UNION ALL SELECT 'gold', 'fact_payroll', business_id FROM fact_payroll
), unused (layer, table_name) AS (
    SELECT layer, table_name FROM owned ANTI JOIN active USING (business_id)
    UNION ALL
    SELECT 'gold', 'dim_employee' FROM clean_payroll
    GROUP BY employee_id, employee_name, role, type, account HAVING NOT bool_or(business_id IN (FROM active))
    UNION ALL
    SELECT 'gold', 'dim_product' FROM clean_sales
    GROUP BY product_id, product_category, product_type, product_detail HAVING NOT bool_or(business_id IN (FROM active))
), stored (layer, table_name, rows_before) AS (
    SELECT 'bronze', table_name, raw_rows FROM silver_build
    UNION ALL SELECT 'silver', table_name, clean_rows FROM silver_build
    UNION ALL SELECT 'gold', table_name, row_count FROM gold_build
)
SELECT layer, table_name, rows_before, count(unused.layer) AS rows_removed, rows_before - rows_removed AS rows_after
FROM stored LEFT JOIN unused USING (layer, table_name)
GROUP BY layer, table_name, rows_before
