-- Each uploaded record's id and money as written, its unreadable numbers, and its money rounded only at the end.
-- uses: statement_records
WITH declared (feed, id_name, money_name, whole_names, money_names) AS (VALUES
    ('checking_main', 'transaction_id', 'amount', ['transaction_id'], ['amount', 'balance']),
    ('checking_secondary', 'transaction_id', 'amount', ['transaction_id'], ['amount', 'balance']),
    ('credit_card', 'transaction_id', 'amount', ['transaction_id'], ['amount', 'balance']),
    ('pos_transactions', 'transaction_id', 'unit_price', ['transaction_id', 'product_id'], ['unit_price']),
    ('payroll_payments', 'employee_id', 'amount', ['employee_id'], ['amount'])
), parsed AS (
    SELECT *, if(feed = 'pos_transactions', value['transaction_qty'], '1') AS quantity_text,
           try_cast(regexp_extract(quantity_text, '^-?\d+$') AS int) AS quantity,
           [try_cast(regexp_extract(value[name], '^-?\d+$') AS bigint) FOR name IN whole_names] AS wholes,
           [try_cast(regexp_extract(value[name], '^-?\d+(\.\d{1,6})?$') AS decimal(22,6))
            FOR name IN money_names] AS sums
    FROM statement_records JOIN declared USING (feed)
)
SELECT file_id, line_number, business_id, feed, value[id_name] AS id_text, value[money_name] AS money_text,
       (list_count([value[name] FOR name IN whole_names || money_names] || [quantity_text])
           - list_count(wholes) - list_count(sums) - list_count([quantity]))::int AS unreadable_values,
       try_cast(round(quantity * sums[1], 2) AS decimal(18,2)) AS line_money
FROM parsed
