-- All ledger lines with their keys.
-- uses: unify_ledgers, dim_categories
SELECT transaction_id, CASE WHEN year(date) IN (2022, 2023) THEN strftime(date, '%Y%m%d')::int END AS date_key, date,
       account_key, account_name, coalesce(category_key, 109) AS category_key, category AS category_name,
       type, description, amount, signed_amount, balance, business_id
FROM unify_ledgers LEFT JOIN dim_categories ON category = category_name
