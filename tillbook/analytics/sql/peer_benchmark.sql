-- Cash margins among businesses of the same format.
-- uses: monthly_cash_flow
WITH margins AS (
    SELECT business_id, month_key, shop_format,
           round(((net_cash_flow * 1000000)::hugeint
                  // nullif(cash_revenue * 100, 0)::bigint)::decimal(30) * 0.01, 1)::double
               AS net_margin_pct
    FROM monthly_cash_flow LEFT JOIN businesses USING (business_id)
    WHERE month_key IS NOT NULL AND cash_revenue > 0
)
SELECT *, count(*) OVER peers AS peer_count, quantile_disc(net_margin_pct, 0.5) OVER peers AS peer_median_pct,
       rank() OVER (peers ORDER BY net_margin_pct DESC) AS margin_rank
FROM margins
WINDOW peers AS (PARTITION BY month_key, shop_format)
