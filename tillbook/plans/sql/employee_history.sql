-- Each person's runs of payments under the same terms.
-- uses: clean_payroll
WITH payments AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY pay_date) - row_number() OVER (
        PARTITION BY employee_id, business_id, employee_name, role, type, account ORDER BY pay_date
    ) AS run
    FROM clean_payroll
    WHERE employee_id IS NOT NULL AND pay_date IS NOT NULL
), runs AS (
    SELECT employee_id, business_id, employee_name, role, type AS pay_type, account, run, min(pay_date) AS valid_from
    FROM payments
    GROUP BY ALL
)
SELECT employee_id, row_number() OVER in_time AS version, business_id, employee_name, role, pay_type, account,
       valid_from, lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM runs
WINDOW in_time AS (PARTITION BY employee_id ORDER BY valid_from)
