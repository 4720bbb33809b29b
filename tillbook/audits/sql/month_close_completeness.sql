-- How much of each month's rows and money had arrived some days after it ended.
-- uses: clean_checking_main, clean_checking_secondary, clean_credit_card, clean_sales, clean_payroll
WITH records (table_name, dated, received_at, money) AS (
    SELECT 'checking_main', date,
           (SELECT min(received_at) FROM checking_main
            WHERE transaction_id IS NOT DISTINCT FROM kept.transaction_id), amount
    FROM clean_checking_main kept
    UNION ALL
    SELECT 'checking_secondary', date,
           (SELECT min(received_at) FROM checking_secondary
            WHERE transaction_id IS NOT DISTINCT FROM kept.transaction_id), amount
    FROM clean_checking_secondary kept
    UNION ALL
    SELECT 'credit_card', date,
           (SELECT min(received_at) FROM credit_card
            WHERE transaction_id IS NOT DISTINCT FROM kept.transaction_id), amount
    FROM clean_credit_card kept
    UNION ALL
    SELECT 'pos_transactions', transaction_date,
           (SELECT min(received_at) FROM pos_transactions
            WHERE transaction_id IS NOT DISTINCT FROM kept.transaction_id), revenue
    FROM clean_sales kept
    UNION ALL
    SELECT 'payroll_payments', pay_date,
           (SELECT min(received_at) FROM payroll_payments raw LEFT JOIN readable_dates ON text = raw.pay_date
            WHERE raw.employee_id IS NOT DISTINCT FROM kept.employee_id
              AND real_day IS NOT DISTINCT FROM kept.pay_date), amount
    FROM clean_payroll kept
), closes AS (
    SELECT *, unnest([1, 3, 7, 30]) AS days_waited FROM records WHERE dated IS NOT NULL
)
SELECT table_name, strftime(dated, '%Y-%m') AS month_key, days_waited, count(*) AS final_rows,
       count(*) FILTER (late) AS missing_rows, coalesce(sum(abs(money)) FILTER (late), 0) AS missing_money,
       round((final_rows - missing_rows) * 10000 // final_rows * 0.01, 1)::double AS complete_pct
FROM (SELECT *, received_at::date > last_day(dated) + days_waited AS late FROM closes)
GROUP BY table_name, month_key, days_waited
