-- The narrowest type that fits all values of each column of each file.
-- uses: statement_lines
WITH cells AS (
    SELECT file_id, feed, line_number, unnest(fields) AS text, generate_subscripts(fields, 1) AS position
    FROM statement_lines
)
SELECT head.file_id, head.feed, head.position, head.text AS column_name, CASE
           WHEN count(cell.text) = 0 THEN 'string'
           WHEN bool_and(try_cast(regexp_extract(cell.text, '^-?\d+$') AS int) IS NOT NULL) THEN 'int'
           WHEN bool_and(try_cast(regexp_extract(cell.text, '^-?\d+$') AS bigint) IS NOT NULL) THEN 'bigint'
           WHEN bool_and(regexp_full_match(cell.text, '-?\d+(\.\d+)?')) THEN 'double'
           WHEN bool_and(try_cast(regexp_extract(cell.text, '^\d{4}-\d\d-\d\d$') AS date) IS NOT NULL) THEN 'date'
           WHEN bool_and(regexp_full_match(cell.text, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')) THEN 'timestamp'
           ELSE 'string' END AS inferred_type,
       count(cell.text) AS value_count
FROM (FROM cells WHERE line_number = 1) head
LEFT JOIN (FROM cells WHERE line_number > 1 AND text <> '') cell USING (file_id, position)
GROUP BY ALL
