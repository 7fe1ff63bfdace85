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
)
SELECT room_type, CAST(sum(CAST(CASE WHEN regexp_full_match(price, '[+-]?[0-9]+') THEN TRY_CAST(price AS INTEGER) END AS BIGINT)) AS DOUBLE) / count(CASE WHEN regexp_full_match(price, '[+-]?[0-9]+') THEN TRY_CAST(price AS INTEGER) END) AS avg_price
FROM acc WHERE room_type <> ''
GROUP BY room_type
