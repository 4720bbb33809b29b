-- Every record of every uploaded file, with a map from header names to its non-empty fields.
-- uses: statement_lines
SELECT record.*, coalesce(header.fields, []) AS names, map_from_entries(list_transform(
    list_distinct(header.fields), lambda name: (name, nullif(record.fields[list_position(header.fields, name)], ''))
)) AS value
FROM statement_lines record
LEFT JOIN statement_lines header ON header.file_id = record.file_id AND header.line_number = 1
WHERE record.line_number > 1
