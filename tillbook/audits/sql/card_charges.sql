-- Complete card debits that are not payments to the card.
-- uses: clean_credit_card
SELECT business_id, transaction_id, date, vendor, amount
FROM clean_credit_card
WHERE type = 'Debit' AND vendor <> 'Payment to CC'
  AND transaction_id IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL
