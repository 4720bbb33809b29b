-- Card charges by month.
-- uses: categorize_vendors
SELECT business_id, strftime(date, '%Y-%m') AS month_key, sum(amount) AS total_cc_spend,
       sum(amount) FILTER (category = 'Marketing') AS marketing_spend,
       sum(amount) FILTER (category = 'Utilities') AS utilities_spend,
       sum(amount) FILTER (category = 'Supplies & COGS') AS supplies_spend
FROM categorize_vendors
WHERE type = 'Debit'
GROUP BY ALL
