-- Card lines with their vendor's category.
-- uses: clean_credit_card, vendor_rules
SELECT transaction_id, business_id, date, vendor, type, amount, coalesce(known_category, 'Other') AS category
FROM clean_credit_card LEFT JOIN vendor_rules USING (vendor)
