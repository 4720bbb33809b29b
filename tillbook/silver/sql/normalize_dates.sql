-- Raw main-account lines with real dates and their parts.
-- uses: readable_dates
SELECT raw.* REPLACE (real_day AS date), day(real_day) AS day, month(real_day) AS month, year(real_day) AS year
FROM checking_main raw LEFT JOIN readable_dates ON text = date
