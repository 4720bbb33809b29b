-- People paid, hired, returned and gone, by month.
-- uses: clean_payroll
WITH people AS (
    SELECT business_id, employee_id, date_trunc('month', pay_date) AS first_day, sum(amount) AS paid,
           first_day = min(first_day) OVER (PARTITION BY business_id, employee_id) AS is_new
    FROM clean_payroll
    WHERE employee_id IS NOT NULL AND pay_date IS NOT NULL
    GROUP BY business_id, employee_id, first_day
), months AS (
    SELECT business_id, first_day, list(employee_id) AS staff, count(*) FILTER (is_new) AS hires,
           coalesce(sum(paid) FILTER (is_new), 0) AS new_hire_pay
    FROM people
    GROUP BY ALL
)
SELECT own.business_id, strftime(own.first_day, '%Y-%m') AS month_key, len(own.staff) AS headcount,
       if(earlier.staff IS NULL, NULL, own.hires) AS hires,
       if(earlier.staff IS NULL, NULL, headcount - own.hires - len(list_intersect(own.staff, earlier.staff)))
           AS returns,
       if(earlier.staff IS NULL, NULL, own.new_hire_pay) AS new_hire_pay,
       len(earlier.staff) - len(list_intersect(own.staff, earlier.staff)) AS departures,
       round(departures * 10000 // len(earlier.staff) * 0.01, 1)::double AS turnover_pct
FROM months own
LEFT JOIN months earlier
       ON earlier.business_id = own.business_id AND earlier.first_day = own.first_day - INTERVAL 1 MONTH
