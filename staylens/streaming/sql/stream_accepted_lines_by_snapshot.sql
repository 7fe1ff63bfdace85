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
landing AS (
    SELECT source_file, min(snapshot_date) AS snapshot_date, min(landed_at) AS landed_at
    FROM listing_files GROUP BY source_file
),
per_file AS (
    SELECT l.snapshot_date,
           l.landed_at > CAST(l.snapshot_date AS TIMESTAMPTZ) + INTERVAL 720 HOUR AS late,
           count(acc.source_file) AS lines
    FROM landing l LEFT JOIN acc USING (source_file)
    GROUP BY 1, 2
)
SELECT snapshot_date,
       CAST(coalesce(sum(lines) FILTER (WHERE NOT late), 0) AS BIGINT) AS accepted_lines,
       CAST(coalesce(sum(lines) FILTER (WHERE late), 0) AS BIGINT) AS late_lines
FROM per_file
GROUP BY snapshot_date
