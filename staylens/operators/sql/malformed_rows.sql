WITH split AS (
    SELECT source_file, line_no, line, string_split(rtrim(line, ','), ',') AS f
    FROM listing_lines
    WHERE NOT starts_with(line, 'id')
)
SELECT source_file, line_no, line, CAST(len(f) AS INTEGER) AS field_count
FROM split
WHERE len(f) <> 16
