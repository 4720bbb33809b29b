-- The summary's real months, with consecutive numbers.
-- uses: fact_monthly_summary
SELECT *, calendar_year * 12 + month_key[6:]::int AS serial FROM fact_monthly_summary WHERE month_key IS NOT NULL
