-- Fact rows that miss a dimension or match it more than once.
-- uses: fact_transactions, fact_sales, fact_payroll, dim_categories, dim_product, dim_employee
FROM (
    SELECT 'ledger_no_date_key', (SELECT count(*) FROM fact_transactions), count(*), coalesce(sum(amount), 0)
    FROM fact_transactions WHERE date_key IS NULL
    UNION ALL
    SELECT 'ledger_unknown_category', (SELECT count(*) FROM fact_transactions), count(*), coalesce(sum(amount), 0)
    FROM fact_transactions WHERE (category_name IN (SELECT category_name FROM dim_categories)) IS NOT TRUE
    UNION ALL
    SELECT 'ledger_odd_type', (SELECT count(*) FROM fact_transactions), count(*), coalesce(sum(amount), 0)
    FROM fact_transactions WHERE (type IN ('Debit', 'Credit')) IS NOT TRUE
    UNION ALL
    SELECT 'sale_no_date_key', (SELECT count(*) FROM fact_sales), count(*), coalesce(sum(revenue), 0)
    FROM fact_sales WHERE date_key IS NULL
    UNION ALL
    SELECT 'sale_no_product', (SELECT count(*) FROM fact_sales), count(*), coalesce(sum(revenue), 0)
    FROM fact_sales WHERE product_key IS NULL
    UNION ALL
    SELECT 'sale_ambiguous_product', (SELECT count(*) FROM fact_sales), count(*), coalesce(sum(revenue), 0)
    FROM fact_sales WHERE product_key IN (SELECT product_key FROM dim_product GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'pay_no_employee', (SELECT count(*) FROM fact_payroll), count(*), coalesce(sum(total_paid), 0)
    FROM fact_payroll WHERE employee_key IS NULL
    UNION ALL
    SELECT 'pay_ambiguous_employee', (SELECT count(*) FROM fact_payroll), count(*), coalesce(sum(total_paid), 0)
    FROM fact_payroll WHERE employee_key IN (SELECT employee_key FROM dim_employee GROUP BY 1 HAVING count(*) > 1)
) checks (check_name, checked_rows, failing_rows, failing_money)
