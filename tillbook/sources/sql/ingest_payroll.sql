-- The typed records of all files uploaded to payroll_payments.
-- uses: statement_records
SELECT try_cast(regexp_extract(value['employee_id'], '^-?\d+$') AS bigint) AS employee_id,
       value['employee_name'] AS employee_name,
       value['role'] AS role,
       value['type'] AS type,
       value['account'] AS account,
       value['pay_date'] AS pay_date,
       try_cast(regexp_extract(value['amount'], '^-?\d+(\.\d\d?)?$') AS decimal(18,2)) AS amount,
       business_id, file_id
FROM statement_records
WHERE feed = 'payroll_payments'
