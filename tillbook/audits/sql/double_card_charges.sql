-- Charges that repeat another within three days.
-- uses: card_charges
SELECT *, lag(transaction_id) OVER alike AS previous_transaction_id, date - lag(date) OVER alike AS days_apart
FROM card_charges
WINDOW alike AS (PARTITION BY business_id, vendor, amount ORDER BY date, transaction_id)
QUALIFY days_apart <= 3
