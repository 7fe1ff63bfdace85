WITH split AS (
    SELECT source_file, line_no, string_split(rtrim(line, ','), ',') AS f
    FROM listing_lines
    WHERE NOT starts_with(line, 'id')
)
SELECT source_file, line_no, CAST(len(f) AS INTEGER) AS field_count, len(f) = 16 AS accepted
FROM split
