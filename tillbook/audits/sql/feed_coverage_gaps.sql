-- Months in which a feed of a business is silent.
-- uses: clean_checking_main, clean_checking_secondary, clean_credit_card, clean_sales, clean_payroll
WITH activity AS (
    SELECT business_id, date_trunc('month', date) AS first_day, 'main' AS feed, 0 AS spend FROM clean_checking_main
    UNION ALL SELECT business_id, date_trunc('month', date), 'secondary', 0 FROM clean_checking_secondary
    UNION ALL SELECT business_id, date_trunc('month', date), 'card', if(type = 'Debit', amount, 0)
              FROM clean_credit_card
    UNION ALL SELECT business_id, date_trunc('month', transaction_date), 'sales', 0 FROM clean_sales
    UNION ALL SELECT business_id, date_trunc('month', pay_date), 'payroll', amount FROM clean_payroll
), months AS (
    SELECT business_id, unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM activity
    GROUP BY business_id
)
SELECT business_id, strftime(first_day, '%Y-%m') AS month_key, count(*) FILTER (feed = 'main') AS main_rows,
       count(*) FILTER (feed = 'secondary') AS secondary_rows, count(*) FILTER (feed = 'card') AS card_rows,
       count(*) FILTER (feed = 'sales') AS sales_rows, count(*) FILTER (feed = 'payroll') AS payroll_rows,
       if(main_rows > 0, 0, coalesce(sum(spend), 0)) AS omitted_spend
FROM months LEFT JOIN activity USING (business_id, first_day)
WHERE year(first_day) IN (2022, 2023)
GROUP BY business_id, first_day
HAVING count(DISTINCT feed) < 5
