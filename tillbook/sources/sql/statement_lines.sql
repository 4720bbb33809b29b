-- Every line of every uploaded file with its fields. Line 1 is the header.
WITH split AS (
    SELECT * EXCLUDE (content), regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM feed_files
), lines AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number FROM split
)
SELECT *, list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
) AS fields
FROM lines
WHERE line <> ''
