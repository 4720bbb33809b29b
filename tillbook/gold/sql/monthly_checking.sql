-- The main account by month.
-- uses: clean_checking_main
SELECT business_id, strftime(date, '%Y-%m') AS month_key,
       sum(amount) FILTER (category = 'Sales Revenue') AS cash_revenue,
       sum(amount) FILTER (category = 'COGS') AS cogs_expense,
       sum(amount) FILTER (category = 'Operating Expense') AS operating_expense,
       list(balance ORDER BY date DESC, transaction_id DESC NULLS LAST)[1] AS month_end_balance
FROM clean_checking_main
GROUP BY ALL
