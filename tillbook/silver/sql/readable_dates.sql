-- Every date text in the feeds that names a real day, with that day.
SELECT text, try_strptime(text, ['%Y-%m-%d', '%m/%d/%Y'])::date AS real_day
FROM (
    SELECT date AS text FROM checking_main
    UNION SELECT date FROM checking_secondary
    UNION SELECT date FROM credit_card
    UNION SELECT transaction_date FROM pos_transactions
    UNION SELECT pay_date FROM payroll_payments
)
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}') AND real_day >= DATE '0001-01-01'
