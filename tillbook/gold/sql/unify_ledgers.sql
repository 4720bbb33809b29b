-- The lines of all three accounts in one layout.
-- uses: clean_checking_main, clean_checking_secondary, clean_credit_card, vendor_rules
SELECT transaction_id, date, 1 AS account_key, 'Checking Main' AS account_name, category,
       type, description, amount, signed_amount, balance, business_id
FROM clean_checking_main
UNION ALL
SELECT transaction_id, date, 2, 'Checking Secondary', category,
       type, description, amount, signed_amount, balance, business_id
FROM clean_checking_secondary
UNION ALL
SELECT transaction_id, date, 3, 'Credit Card', coalesce(known_category, 'Other'),
       type, vendor, amount, signed_amount, balance, business_id
FROM clean_credit_card LEFT JOIN vendor_rules USING (vendor)
