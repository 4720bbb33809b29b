-- The card with real dates, signed amounts and one row per transaction.
-- uses: readable_dates
SELECT *, year(date) AS year, month(date) AS month, day(date) AS day,
       CASE WHEN type = 'Debit' THEN -amount ELSE amount END AS signed_amount
FROM (
    SELECT raw.* REPLACE (real_day AS date)
    FROM credit_card raw LEFT JOIN readable_dates ON text = date
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id ORDER BY date, vendor, type, amount, balance, business_id, received_at
)
