WITH rejected AS (
    SELECT source_file, line_no, line,
           string_split(array_to_string(list_transform(string_split(line, '"'),
               lambda part, i: CASE WHEN i % 2 = 1 THEN replace(part, ',', chr(1)) ELSE part END), '"'), chr(1)) AS f
    FROM listing_lines
    WHERE NOT starts_with(line, 'id') AND len(string_split(rtrim(line, ','), ',')) <> 16
),
judged AS (
    SELECT *, regexp_matches(line, '^[0-9]+,') AND len(f) >= 16 AND len(list_filter(f[17:], lambda x: x <> '')) = 0 AS alone
    FROM rejected
),
joined AS (
    SELECT a.source_file, a.line_no, a.line || chr(10) || b.line AS line
    FROM judged a JOIN judged b ON a.source_file = b.source_file AND b.line_no = a.line_no + 1
    WHERE NOT a.alone AND NOT regexp_matches(b.line, '^[0-9]+,')
),
pairs AS (
    SELECT source_file, line_no, line,
           string_split(array_to_string(list_transform(string_split(line, '"'),
               lambda part, i: CASE WHEN i % 2 = 1 THEN replace(part, ',', chr(1)) ELSE part END), '"'), chr(1)) AS f
    FROM joined
),
records AS (
    SELECT source_file, line_no, 1 AS line_count, f FROM judged WHERE alone
    UNION ALL
    SELECT source_file, line_no, 2, f FROM pairs
    WHERE regexp_matches(line, '^[0-9]+,') AND len(f) >= 16 AND len(list_filter(f[17:], lambda x: x <> '')) = 0
),
plain AS (
    SELECT source_file, line_no, line_count,
           list_transform(f, lambda x: CASE WHEN len(x) > 1 AND starts_with(x, '"') AND ends_with(x, '"')
               THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
    FROM records
)
SELECT source_file, line_no, line_count,
       f[1] AS id, f[2] AS name, f[3] AS host_id, f[4] AS host_name, f[5] AS neighborhood, f[6] AS sub_neighborhood,
       f[7] AS latitude, f[8] AS longitude, f[9] AS room_type, f[10] AS price, f[11] AS minimum_nights,
       f[12] AS number_of_reviews, f[13] AS last_review, f[14] AS reviews_per_month, f[15] AS host_listings_count,
       f[16] AS availability_365
FROM plain
