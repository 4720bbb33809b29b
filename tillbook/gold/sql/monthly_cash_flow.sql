-- Bank, card and payroll months together.
-- uses: monthly_checking, monthly_card_spend, monthly_payroll
WITH months AS (
    SELECT business_id, month_key, coalesce(COLUMNS(* EXCLUDE (business_id, month_key)), 0)
    FROM monthly_checking
    LEFT JOIN monthly_card_spend USING (business_id, month_key)
    LEFT JOIN monthly_payroll USING (business_id, month_key)
)
SELECT *, cogs_expense + operating_expense + total_payroll + total_cc_spend AS total_expenses,
       cash_revenue - total_expenses AS net_cash_flow,
       CASE WHEN cash_revenue > 0
            THEN round(((total_payroll * 1000000)::hugeint
                        // nullif(cash_revenue * 100, 0)::bigint)::decimal(30) * 0.01, 1)::double
       END AS payroll_pct_of_revenue,
       (month_key[6:]::int + 2) // 3 AS quarter, month_key[:4]::int AS calendar_year
FROM months
