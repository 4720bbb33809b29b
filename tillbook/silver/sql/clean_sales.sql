-- Till sales with real dates and times, revenue, and one row per transaction.
-- uses: readable_dates
WITH dated AS (
    SELECT raw.* REPLACE (real_day AS transaction_date)
    FROM pos_transactions raw LEFT JOIN readable_dates ON text = transaction_date
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(transaction_time, '\d?\d:\d\d:\d\d')
                   THEN try_strptime(transaction_time, '%H:%M:%S') END AS clock
    FROM dated
)
SELECT * EXCLUDE (clock), year(transaction_date) AS year, month(transaction_date) AS month,
       day(transaction_date) AS day, hour(clock) AS hour, transaction_qty * unit_price AS revenue,
       strftime(clock, '%H:%M:%S') AS time_full
FROM timed
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY transaction_date, transaction_time, transaction_qty, unit_price, product_id, product_category,
             product_type, product_detail, business_id, received_at
)
