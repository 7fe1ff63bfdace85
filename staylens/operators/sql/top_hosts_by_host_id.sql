WITH split AS (
    SELECT source_file, line_no, line, string_split(rtrim(line, ','), ',') AS f
    FROM listing_lines
    WHERE NOT starts_with(line, 'id')
),
acc AS (
    SELECT source_file, line_no,
           f[1] AS id, f[2] AS name, f[3] AS host_id, f[4] AS host_name,
           f[5] AS neighborhood, f[6] AS sub_neighborhood, f[7] AS latitude, f[8] AS longitude,
           f[9] AS room_type, f[10] AS price, f[11] AS minimum_nights, f[12] AS number_of_reviews,
           f[13] AS last_review, f[14] AS reviews_per_month, f[15] AS host_listings_count,
           f[16] AS availability_365
    FROM split
    WHERE len(f) = 16
),
counts AS (
    SELECT host_id, count(*) AS listing_count FROM acc WHERE host_id <> '' GROUP BY host_id
),
top AS (
    SELECT host_id, listing_count,
           CAST(row_number() OVER (ORDER BY listing_count DESC, host_id) AS INTEGER) AS rank
    FROM counts
    ORDER BY listing_count DESC, host_id
    LIMIT 10
),
names AS (
    SELECT host_id, host_name, count(*) AS n FROM acc
    WHERE host_id <> '' AND host_name <> '' GROUP BY host_id, host_name
),
best AS (
    SELECT host_id, host_name FROM (
        SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY n DESC, host_name) AS rn FROM names
    ) WHERE rn = 1
)
SELECT top.host_id, best.host_name, top.listing_count, top.rank
FROM top LEFT JOIN best USING (host_id)
