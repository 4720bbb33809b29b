-- Each description of each person, keyed by the rank of their id.
-- uses: clean_payroll
SELECT DISTINCT employee_id, employee_name, role, type AS pay_type, account,
       dense_rank() OVER (ORDER BY employee_id NULLS FIRST) AS employee_key
FROM clean_payroll
