-- A month's key numbers, with till revenue.
-- uses: fact_sales, fact_monthly_summary
SELECT business_id, month_key, quarter, cash_revenue AS revenue, total_expenses AS expenses, net_cash_flow,
       month_end_balance AS closing_balance, payroll_pct_of_revenue,
       CASE WHEN avg_3m_expenses > 0
            THEN round((month_end_balance * 10000)::bigint // (avg_3m_expenses * 100)::bigint * 0.01, 1)::double
       END AS cash_runway_months,
       (SELECT sum(sale.revenue) FROM fact_sales sale
        WHERE sale.business_id = own.business_id AND sale.month_key = own.month_key) AS pos_gross_revenue,
       shortage_flag, needs_ai_suggestion
FROM fact_monthly_summary own
