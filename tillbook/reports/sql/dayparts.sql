-- The labelled parts of a trading day, by hour.
SELECT unnest(generate_series(first_hour, last_hour)) AS hour, daypart
FROM (VALUES
    (6, 11, 'Morning (6-11am)'), (12, 14, 'Lunch (12-2pm)'), (15, 17, 'Afternoon (3-5pm)'), (18, 21, 'Evening (6-9pm)')
) parts (first_hour, last_hour, daypart)
