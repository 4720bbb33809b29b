-- Unreadable date texts, grouped by their look.
-- uses: readable_dates
SELECT table_name, regexp_replace(regexp_replace(text, '[A-Za-z]', 'a', 'g'), '[0-9]', '9', 'g') AS shape,
       count(*) AS row_count, count(DISTINCT business_id) AS business_count, min(text) AS example
FROM (
    SELECT 'checking_main' AS table_name, date AS text, business_id FROM checking_main
    UNION ALL SELECT 'checking_secondary' AS table_name, date AS text, business_id FROM checking_secondary
    UNION ALL SELECT 'credit_card' AS table_name, date AS text, business_id FROM credit_card
    UNION ALL SELECT 'pos_transactions' AS table_name, transaction_date AS text, business_id FROM pos_transactions
    UNION ALL SELECT 'payroll_payments' AS table_name, pay_date AS text, business_id FROM payroll_payments
) ANTI JOIN readable_dates USING (text)
GROUP BY ALL
