-- The change in the main account's balance by month, split by where the money went.
-- uses: clean_checking_main
WITH lines AS (
    SELECT *, CASE WHEN category = 'Sales Revenue' THEN 'takings' WHEN category = 'Internal Transfer' THEN 'transfers'
                   WHEN category IN ('COGS', 'Operating Expense') THEN 'direct' ELSE 'other' END AS kind
    FROM clean_checking_main
    WHERE date IS NOT NULL
), months AS (
    SELECT business_id, strftime(date, '%Y-%m') AS month_key,
           coalesce(sum(signed_amount) FILTER (kind = 'takings'), 0) AS takings,
           coalesce(sum(signed_amount) FILTER (kind = 'direct'), 0) AS direct_costs,
           coalesce(sum(signed_amount) FILTER (kind = 'transfers'), 0) AS transfers,
           coalesce(sum(signed_amount) FILTER (kind = 'other'), 0) AS other_flows,
           list(balance ORDER BY date DESC, transaction_id DESC NULLS LAST)[1] AS closing_balance
    FROM lines
    GROUP BY ALL
)
SELECT business_id, month_key, lag(closing_balance) OVER in_time AS opening_balance,
       takings, direct_costs, transfers, other_flows, closing_balance,
       closing_balance - opening_balance - takings - direct_costs - transfers - other_flows AS unexplained
FROM months
WINDOW in_time AS (PARTITION BY business_id ORDER BY month_key)
