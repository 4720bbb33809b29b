-- Payroll with real dates and one payment per person and day.
-- uses: readable_dates
SELECT *, year(pay_date) AS year, month(pay_date) AS month, day(pay_date) AS day, NULL::varchar AS silver_dq_flag
FROM (
    SELECT raw.* REPLACE (real_day AS pay_date)
    FROM payroll_payments raw LEFT JOIN readable_dates ON text = pay_date
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY employee_id, pay_date ORDER BY employee_name, role, type, account, amount, business_id, received_at
)
