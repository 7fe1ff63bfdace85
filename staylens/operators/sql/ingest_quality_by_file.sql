WITH lines AS (
    SELECT source_file, line,
           starts_with(line, 'id') AS header,
           string_split(rtrim(line, ','), ',') AS f
    FROM listing_lines
)
SELECT source_file,
       count(*) AS line_count,
       count(*) FILTER (WHERE header) AS header_lines,
       count(*) FILTER (WHERE NOT header AND len(f) = 16) AS accepted_lines,
       count(*) FILTER (WHERE NOT header AND len(f) <> 16) AS rejected_lines,
       count(*) FILTER (WHERE regexp_full_match(line, '\s*')) AS blank_lines,
       count(*) FILTER (WHERE NOT header AND len(f) = 16 AND f[4] = '') AS empty_host_name,
       count(*) FILTER (WHERE NOT header AND len(f) = 16 AND f[5] = '') AS empty_neighborhood,
       count(*) FILTER (WHERE NOT header AND len(f) = 16 AND f[9] = '') AS empty_room_type
FROM lines
GROUP BY source_file
