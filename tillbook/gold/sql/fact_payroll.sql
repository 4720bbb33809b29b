-- Pay per business, month and person.
-- uses: clean_payroll, dim_employee
SELECT business_id, strftime(pay_date, '%Y-%m') AS month_key, employee_id, employee_key, employee_name, role, type,
       sum(amount) AS total_paid, count(*) AS num_payments
FROM clean_payroll LEFT JOIN (SELECT DISTINCT employee_id, employee_key FROM dim_employee) USING (employee_id)
GROUP BY ALL
