-- Pay by month.
-- uses: clean_payroll
SELECT business_id, strftime(pay_date, '%Y-%m') AS month_key, sum(amount) AS total_payroll,
       sum(amount) FILTER (type = 'Employee Pay') AS employee_payroll,
       sum(amount) FILTER (type = 'Contractor Pay') AS contractor_payroll
FROM clean_payroll
GROUP BY ALL
