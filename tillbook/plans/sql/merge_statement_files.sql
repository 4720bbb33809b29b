-- The cleaned main account after corrections from uploaded statements.
-- uses: clean_checking_main, ingest_checking_main
WITH uploaded AS (
    SELECT ingest_checking_main.* REPLACE (
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
             THEN try_strptime(date, ['%Y-%m-%d', '%m/%d/%Y'])::date END AS date
    ), received_at
    FROM ingest_checking_main JOIN feed_files USING (file_id)
), deciding AS (
    FROM uploaded
    WHERE transaction_id IS NOT NULL AND date >= DATE '0001-01-01' AND amount IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY received_at DESC, file_id DESC, date, description, category, type, amount, balance
    )
), merged AS (
    SELECT transaction_id, coalesce(fresh.date, kept.date) AS date,
           coalesce(fresh.description, kept.description) AS description,
           coalesce(fresh.category, kept.category) AS category, coalesce(fresh.type, kept.type) AS type,
           coalesce(fresh.amount, kept.amount) AS amount, coalesce(fresh.balance, kept.balance) AS balance,
           coalesce(fresh.business_id, kept.business_id) AS business_id, kept.business_id IS NULL AS is_new,
           (kept.date, kept.description, kept.category, kept.type, kept.amount, kept.balance, kept.business_id) AS was
    FROM clean_checking_main kept FULL JOIN deciding fresh USING (transaction_id)
)
SELECT * EXCLUDE (is_new, was), CASE WHEN type = 'Debit' THEN -amount ELSE amount END AS signed_amount,
       CASE WHEN is_new THEN 'inserted'
            WHEN was IS DISTINCT FROM (date, description, category, type, amount, balance, business_id) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM merged
