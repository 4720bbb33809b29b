-- Totals by quarter, ranked by revenue.
-- uses: fact_monthly_summary
WITH quarters AS (
    SELECT business_id, calendar_year, quarter, format('Q{} {}', quarter, calendar_year) AS quarter_label,
           sum(cash_revenue) AS total_revenue, sum(total_expenses) AS total_expenses,
           sum(net_cash_flow) AS total_net_cash_flow,
           round((sum(cash_revenue) * 1000)::bigint // count(*) * 0.001, 2) AS avg_monthly_revenue
    FROM fact_monthly_summary
    GROUP BY ALL
)
SELECT *, (
    SELECT 1 + count(*) FROM quarters other
    WHERE other.business_id = own.business_id AND other.total_revenue > own.total_revenue
) AS revenue_rank
FROM quarters own
