-- Totals over each business and all that it owns.
-- uses: fact_monthly_summary
WITH RECURSIVE chains AS (
    SELECT business_id AS member, business_id AS owner, parent_id, [business_id] AS path FROM businesses
    UNION ALL
    SELECT member, above.business_id, above.parent_id, list_append(path, above.business_id)
    FROM chains JOIN businesses above ON above.business_id = chains.parent_id
    WHERE NOT list_contains(path, above.business_id)
)
SELECT owner AS business_id, count(DISTINCT member) AS group_size, max(len(path)) - 1 AS group_depth,
       coalesce(sum(cash_revenue), 0) AS group_revenue, coalesce(sum(total_expenses), 0) AS group_expenses,
       coalesce(sum(net_cash_flow), 0) AS group_net_cash_flow,
       count(*) FILTER (shortage_flag = 'CRITICAL') AS critical_months
FROM chains LEFT JOIN fact_monthly_summary ON member = fact_monthly_summary.business_id
GROUP BY owner
