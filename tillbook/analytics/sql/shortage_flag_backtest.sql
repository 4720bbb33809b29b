-- How often each flag follows each other flag.
-- uses: dated_months
WITH counted AS (
    SELECT later.serial - own.serial AS horizon_months, own.shortage_flag, later.shortage_flag AS later_flag,
           count(*) AS pairs
    FROM dated_months own
    JOIN dated_months later ON later.business_id = own.business_id AND later.serial - own.serial IN (1, 2, 3)
    GROUP BY ALL
)
SELECT *, round(pairs * 10000 // sum(pairs) OVER (PARTITION BY horizon_months, shortage_flag)::bigint * 0.01, 1)::double
           AS share_pct
FROM counted
