-- The card vendors whose category is known.
FROM (VALUES
    ('Facebook Ads', 'Marketing'), ('Local Print Shop', 'Marketing'), ('Utility Company', 'Utilities'),
    ('Coffee Supplier', 'Supplies & COGS'), ('Payment to CC', 'Internal Transfer')
) known (vendor, known_category)
