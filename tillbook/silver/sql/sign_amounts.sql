-- Raw main-account lines with debits as negative amounts.
SELECT *, CASE WHEN type = 'Debit' THEN -amount ELSE amount END AS signed_amount
FROM checking_main
