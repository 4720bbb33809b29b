-- Control totals of the five cleaned tables.
-- uses: clean_checking_main, clean_checking_secondary, clean_credit_card, clean_sales, clean_payroll
SELECT table_name, raw_rows, clean_rows, raw_rows - clean_rows AS dropped_rows,
       clean_rows - dated_rows AS unparsed_dates, coalesce(money, 0) AS control_total
FROM (
    SELECT 'checking_main', (SELECT count(*) FROM checking_main), count(*), count(date), sum(signed_amount)
    FROM clean_checking_main
    UNION ALL
    SELECT 'checking_secondary', (SELECT count(*) FROM checking_secondary), count(*), count(date), sum(signed_amount)
    FROM clean_checking_secondary
    UNION ALL
    SELECT 'credit_card', (SELECT count(*) FROM credit_card), count(*), count(date), sum(signed_amount)
    FROM clean_credit_card
    UNION ALL
    SELECT 'pos_transactions', (SELECT count(*) FROM pos_transactions), count(*), count(transaction_date), sum(revenue)
    FROM clean_sales
    UNION ALL
    SELECT 'payroll_payments', (SELECT count(*) FROM payroll_payments), count(*), count(pay_date), sum(amount)
    FROM clean_payroll
) totals (table_name, raw_rows, clean_rows, dated_rows, money)
