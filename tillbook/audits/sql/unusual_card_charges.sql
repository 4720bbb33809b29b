-- Charges far above the median for their business and vendor.
-- uses: card_charges
WITH centred AS (
    SELECT *, quantile_disc(amount, 0.5) OVER (PARTITION BY business_id, vendor) AS median_amount
    FROM card_charges
    QUALIFY count(*) OVER (PARTITION BY business_id, vendor) >= 8
)
SELECT *, quantile_disc(abs(amount - median_amount), 0.5) OVER (PARTITION BY business_id, vendor) AS typical_deviation
FROM centred
QUALIFY amount > median_amount + 6 * typical_deviation AND amount > 2 * median_amount
