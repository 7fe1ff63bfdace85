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
deliveries AS (
    SELECT source_file, landed_at, snapshot_date FROM listing_files
    UNION ALL
    SELECT DISTINCT source_file, NULL, NULL FROM listing_lines
    WHERE source_file NOT IN (SELECT source_file FROM listing_files)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY landed_at, snapshot_date) AS delivery_no
    FROM deliveries
),
lines AS (
    SELECT source_file, count(*) AS n FROM acc GROUP BY source_file
)
SELECT source_file, delivery_no, landed_at, snapshot_date,
       CASE WHEN delivery_no > 1 THEN 'repeat'
            WHEN landed_at IS NULL THEN 'unlogged'
            WHEN landed_at > CAST(snapshot_date AS TIMESTAMPTZ) + INTERVAL 720 HOUR THEN 'late'
            ELSE 'on_time' END AS status,
       CAST(CASE WHEN delivery_no = 1 THEN coalesce(n, 0) ELSE 0 END AS BIGINT) AS accepted_lines
FROM numbered LEFT JOIN lines USING (source_file)
