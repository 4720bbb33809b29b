-- The typed records of all files uploaded to pos_transactions.
-- uses: statement_records
SELECT try_cast(regexp_extract(value['transaction_id'], '^-?\d+$') AS bigint) AS transaction_id,
       value['transaction_date'] AS transaction_date,
       value['transaction_time'] AS transaction_time,
       try_cast(regexp_extract(value['transaction_qty'], '^-?\d+$') AS int) AS transaction_qty,
       try_cast(regexp_extract(value['unit_price'], '^-?\d+(\.\d\d?)?$') AS decimal(18,2)) AS unit_price,
       try_cast(regexp_extract(value['product_id'], '^-?\d+$') AS bigint) AS product_id,
       value['product_category'] AS product_category,
       value['product_type'] AS product_type,
       value['product_detail'] AS product_detail,
       business_id, file_id
FROM statement_records
WHERE feed = 'pos_transactions'
