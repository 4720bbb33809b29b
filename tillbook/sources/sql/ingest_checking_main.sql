-- The typed records of all files uploaded to checking_main.
-- uses: statement_records
SELECT try_cast(regexp_extract(value['transaction_id'], '^-?\d+$') AS bigint) AS transaction_id,
       value['date'] AS date,
       value['description'] AS description,
       value['category'] AS category,
       value['type'] AS type,
       try_cast(regexp_extract(value['amount'], '^-?\d+(\.\d\d?)?$') AS decimal(18,2)) AS amount,
       try_cast(regexp_extract(value['balance'], '^-?\d+(\.\d\d?)?$') AS decimal(18,2)) AS balance,
       business_id, file_id
FROM statement_records
WHERE feed = 'checking_main'
