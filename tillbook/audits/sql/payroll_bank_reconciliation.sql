-- The payroll register against wages paid out.
-- uses: clean_payroll, fact_transactions
WITH register AS (
    SELECT business_id, account AS account_name, strftime(pay_date, '%Y-%m') AS month_key,
           count(*) AS lines, sum(amount) AS paid
    FROM clean_payroll WHERE pay_date IS NOT NULL GROUP BY ALL
), bank AS (
    SELECT business_id, account_name, strftime(date, '%Y-%m') AS month_key, count(*) AS lines, sum(amount) AS paid
    FROM fact_transactions
    WHERE date IS NOT NULL AND account_key < 3 AND category_name = 'Payroll' AND type = 'Debit'
    GROUP BY ALL
)
SELECT business_id, account_name, month_key,
       coalesce(register.lines, 0) AS register_rows, coalesce(register.paid, 0) AS register_total,
       coalesce(bank.lines, 0) AS bank_rows, coalesce(bank.paid, 0) AS bank_total,
       bank_total - register_total AS difference,
       CASE WHEN register_rows = 0 THEN 'BANK_ONLY' WHEN bank_rows = 0 THEN 'REGISTER_ONLY'
            WHEN difference = 0 THEN 'MATCHED' ELSE 'DIFFERENT' END AS status
FROM register FULL JOIN bank USING (business_id, account_name, month_key)
