-- Lines whose balance does not follow from the line before.
-- uses: fact_transactions
SELECT business_id, account_key, transaction_id, date, lag(transaction_id) OVER posted AS previous_transaction_id,
       balance, lag(balance) OVER posted + if(account_key = 3, -signed_amount, signed_amount) AS expected_balance,
       balance - expected_balance AS unexplained
FROM fact_transactions
WHERE date IS NOT NULL AND transaction_id IS NOT NULL
WINDOW posted AS (PARTITION BY business_id, account_key ORDER BY date, transaction_id)
QUALIFY unexplained <> 0
