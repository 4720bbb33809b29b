-- Keys that arrived in more than one version.
-- uses: readable_dates, clean_checking_main, clean_checking_secondary, clean_credit_card, clean_sales, clean_payroll
WITH copies AS (
    SELECT 'checking_main' AS table_name, transaction_id AS record_id, NULL::date AS pay_date,
           amount AS money, to_json(copy) AS version
    FROM (SELECT raw.* EXCLUDE (received_at) REPLACE (real_day AS date)
          FROM checking_main raw LEFT JOIN readable_dates ON text = date) copy
    UNION ALL
    SELECT 'checking_secondary' AS table_name, transaction_id AS record_id, NULL::date AS pay_date,
           amount AS money, to_json(copy) AS version
    FROM (SELECT raw.* EXCLUDE (received_at) REPLACE (real_day AS date)
          FROM checking_secondary raw LEFT JOIN readable_dates ON text = date) copy
    UNION ALL
    SELECT 'credit_card' AS table_name, transaction_id AS record_id, NULL::date AS pay_date,
           amount AS money, to_json(copy) AS version
    FROM (SELECT raw.* EXCLUDE (received_at) REPLACE (real_day AS date)
          FROM credit_card raw LEFT JOIN readable_dates ON text = date) copy
    UNION ALL
    SELECT 'pos_transactions' AS table_name, transaction_id AS record_id, NULL::date AS pay_date,
           unit_price AS money, to_json(copy) AS version
    FROM (SELECT raw.* EXCLUDE (received_at) REPLACE (real_day AS transaction_date)
          FROM pos_transactions raw LEFT JOIN readable_dates ON text = transaction_date) copy
    UNION ALL
    SELECT 'payroll_payments' AS table_name, employee_id AS record_id, pay_date AS pay_date,
           amount AS money, to_json(copy) AS version
    FROM (SELECT raw.* EXCLUDE (received_at) REPLACE (real_day AS pay_date)
          FROM payroll_payments raw LEFT JOIN readable_dates ON text = pay_date) copy
), kept (kept_table, kept_id, kept_date, kept_money) AS (
    SELECT 'checking_main', transaction_id, NULL::date, amount FROM clean_checking_main
    UNION ALL SELECT 'checking_secondary', transaction_id, NULL::date, amount FROM clean_checking_secondary
    UNION ALL SELECT 'credit_card', transaction_id, NULL::date, amount FROM clean_credit_card
    UNION ALL SELECT 'pos_transactions', transaction_id, NULL::date, unit_price FROM clean_sales
    UNION ALL SELECT 'payroll_payments', employee_id, pay_date, amount FROM clean_payroll
)
SELECT table_name, record_id, pay_date, count(*) AS raw_rows, count(DISTINCT version) AS versions,
       min(money) AS min_money, max(money) AS max_money, kept_money
FROM copies
JOIN kept ON kept_table = table_name AND kept_id IS NOT DISTINCT FROM record_id
         AND kept_date IS NOT DISTINCT FROM pay_date
GROUP BY ALL
HAVING versions > 1
