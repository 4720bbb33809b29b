-- The main account with real dates, signed amounts and one row per transaction.
-- uses: readable_dates
SELECT *, day(date) AS day, month(date) AS month, year(date) AS year,
       CASE WHEN type = 'Debit' THEN -amount ELSE amount END AS signed_amount
FROM (
    SELECT raw.* REPLACE (real_day AS date)
    FROM checking_main raw LEFT JOIN readable_dates ON text = date
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id ORDER BY date, description, category, type, amount, balance, business_id, received_at
)
