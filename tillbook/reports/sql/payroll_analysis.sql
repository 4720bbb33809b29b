-- Each person's pay as a share of the month's revenue.
-- uses: fact_payroll, fact_monthly_summary
SELECT business_id, month_key, employee_name, role, type AS pay_type, total_paid, cash_revenue,
       CASE WHEN cash_revenue > 0
            THEN round(((total_paid * 1000000)::hugeint
                        // nullif(cash_revenue * 100, 0)::bigint)::decimal(30) * 0.01, 1)::double
            ELSE 0 END AS pct_of_monthly_revenue,
       shortage_flag
FROM fact_payroll LEFT JOIN fact_monthly_summary USING (business_id, month_key)
