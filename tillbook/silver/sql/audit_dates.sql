-- Cleaned rows without a date, per feed.
-- uses: clean_checking_main, clean_checking_secondary, clean_credit_card, clean_sales, clean_payroll
SELECT 'checking_main' AS table_name, 'date' AS date_column,
       count(*) - count(date) AS unparsed_dates
FROM clean_checking_main
UNION ALL
SELECT 'checking_secondary' AS table_name, 'date' AS date_column,
       count(*) - count(date) AS unparsed_dates
FROM clean_checking_secondary
UNION ALL
SELECT 'credit_card' AS table_name, 'date' AS date_column,
       count(*) - count(date) AS unparsed_dates
FROM clean_credit_card
UNION ALL
SELECT 'pos_transactions' AS table_name, 'transaction_date' AS date_column,
       count(*) - count(transaction_date) AS unparsed_dates
FROM clean_sales
UNION ALL
SELECT 'payroll_payments' AS table_name, 'pay_date' AS date_column,
       count(*) - count(pay_date) AS unparsed_dates
FROM clean_payroll
