-- Card spending by month and vendor.
-- uses: categorize_vendors
SELECT business_id, strftime(date, '%Y-%m') AS month_key, vendor, category AS category_name,
       sum(amount) AS total_spend, count(*) AS num_transactions
FROM categorize_vendors
WHERE type = 'Debit' AND category <> 'Internal Transfer'
GROUP BY ALL
