-- Each file's header faults, and its records counted by their first fault.
-- uses: statement_lines, statement_records
WITH declared (feed, date_name, bigints, ints, moneys, texts) AS (VALUES
    ('checking_main', 'date', ['transaction_id'], [], ['amount', 'balance'], ['description', 'category', 'type']),
    ('checking_secondary', 'date', ['transaction_id'], [], ['amount', 'balance'], ['description', 'category', 'type']),
    ('credit_card', 'date', ['transaction_id'], [], ['amount', 'balance'], ['vendor', 'type']),
    ('pos_transactions', 'transaction_date', ['transaction_id', 'product_id'], ['transaction_qty'], ['unit_price'],
     ['transaction_time', 'product_category', 'product_type', 'product_detail']),
    ('payroll_payments', 'pay_date', ['employee_id'], [], ['amount'], ['employee_name', 'role', 'type', 'account'])
), verdicts AS (
    SELECT file_id, CASE
        WHEN len(fields) <> len(names) OR NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*')
            THEN 'bad_shape'
        WHEN list_bool_or(
            [value[n] <> '' AND try_cast(regexp_extract(value[n], '^-?\d+$') AS bigint) IS NULL FOR n IN bigints]
            || [value[n] <> '' AND try_cast(regexp_extract(value[n], '^-?\d+$') AS int) IS NULL FOR n IN ints]
            || [value[n] <> '' AND try_cast(regexp_extract(value[n], '^-?\d+(\.\d\d?)?$') AS decimal(18,2)) IS NULL
                FOR n IN moneys]
        ) THEN 'bad_number'
        WHEN value[bigints[1]] IS NULL THEN 'missing_id'
        WHEN try_strptime(value[date_name], ['%Y-%m-%d', '%m/%d/%Y']) >= DATE '0001-01-01'
             AND regexp_full_match(value[date_name], '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}') THEN 'accepted'
        ELSE 'bad_date' END AS verdict
    FROM statement_records JOIN declared USING (feed)
), headers AS (
    SELECT file_id, business_id, feed, coalesce(fields, []) AS names,
           [date_name] || bigints || ints || moneys || texts AS expected
    FROM feed_files JOIN declared USING (feed)
    LEFT JOIN (SELECT file_id, fields FROM statement_lines WHERE line_number = 1) USING (file_id)
)
SELECT file_id, business_id, feed,
       any_value(len([n FOR n IN expected IF NOT list_contains(names, n)])) AS missing_columns,
       any_value(len([n FOR n IN names IF NOT list_contains(expected, n)])) AS extra_columns,
       count(verdict) AS records,
       count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
       count(*) FILTER (verdict = 'bad_number') AS bad_number,
       count(*) FILTER (verdict = 'missing_id') AS missing_id,
       count(*) FILTER (verdict = 'bad_date') AS bad_date,
       count(*) FILTER (verdict = 'accepted') AS accepted
FROM headers LEFT JOIN verdicts USING (file_id)
GROUP BY file_id, business_id, feed
