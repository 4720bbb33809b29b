-- The rows and businesses that each published view shows.
-- uses: monthly_financial_overview, quarterly_performance, yoy_comparison, cash_runway, expense_breakdown
-- uses: credit_card_vendor_spend, payroll_analysis, sales_product_performance, shortage_detection, business_kpi_summary
FROM (
    SELECT 'vw_monthly_financial_overview', count(*), count(DISTINCT business_id) FROM monthly_financial_overview
    UNION ALL
    SELECT 'vw_quarterly_performance', count(*), count(DISTINCT business_id) FROM quarterly_performance
    UNION ALL
    SELECT 'vw_yoy_comparison', count(*), count(DISTINCT business_id) FROM yoy_comparison
    UNION ALL
    SELECT 'vw_cash_runway', count(*), count(DISTINCT business_id) FROM cash_runway
    UNION ALL
    SELECT 'vw_expense_breakdown', count(*), count(DISTINCT business_id) FROM expense_breakdown
    UNION ALL
    SELECT 'vw_credit_card_vendor_spend', count(*), count(DISTINCT business_id) FROM credit_card_vendor_spend
    UNION ALL
    SELECT 'vw_payroll_analysis', count(*), count(DISTINCT business_id) FROM payroll_analysis
    UNION ALL
    SELECT 'vw_sales_product_performance', count(*), count(DISTINCT business_id) FROM sales_product_performance
    UNION ALL
    SELECT 'vw_shortage_detection', count(*), count(DISTINCT business_id) FROM shortage_detection
    UNION ALL
    SELECT 'vw_business_kpi_summary', count(*), count(DISTINCT business_id) FROM business_kpi_summary
) views (view_name, row_count, business_count)
