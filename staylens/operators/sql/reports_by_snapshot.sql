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
file_dates AS (
    SELECT source_file, min(snapshot_date) AS snapshot_date FROM listing_files GROUP BY source_file
),
dated AS (
    SELECT acc.*, file_dates.snapshot_date FROM acc JOIN file_dates USING (source_file)
),
nb AS (
    SELECT snapshot_date, 'avg_price_by_neighborhood' AS report, neighborhood AS key, avg(TRY_CAST(trim(price) AS DOUBLE)) AS value
    FROM dated WHERE neighborhood <> '' GROUP BY snapshot_date, neighborhood
),
rt AS (
    SELECT snapshot_date, 'avg_price_by_room_type' AS report, room_type AS key,
           CAST(sum(CASE WHEN regexp_full_match(price, '[+-]?[0-9]+') THEN TRY_CAST(price AS INTEGER) END) AS DOUBLE) / count(CASE WHEN regexp_full_match(price, '[+-]?[0-9]+') THEN TRY_CAST(price AS INTEGER) END) AS value
    FROM dated WHERE room_type <> '' GROUP BY snapshot_date, room_type
),
nc AS (
    SELECT snapshot_date, 'count_listings_by_neighborhood' AS report, neighborhood AS key, CAST(count(*) AS DOUBLE) AS value
    FROM dated WHERE neighborhood <> '' GROUP BY snapshot_date, neighborhood
),
pr AS (
    SELECT snapshot_date, 'count_listings_by_price_range' AS report, CASE WHEN CASE WHEN regexp_full_match(price, '[+-]?[0-9]+') THEN TRY_CAST(price AS INTEGER) END <= 50 THEN '0-50' WHEN CASE WHEN regexp_full_match(price, '[+-]?[0-9]+') THEN TRY_CAST(price AS INTEGER) END <= 100 THEN '51-100' WHEN CASE WHEN regexp_full_match(price, '[+-]?[0-9]+') THEN TRY_CAST(price AS INTEGER) END <= 200 THEN '101-200' WHEN CASE WHEN regexp_full_match(price, '[+-]?[0-9]+') THEN TRY_CAST(price AS INTEGER) END > 200 THEN '200+' END AS key, CAST(count(*) AS DOUBLE) AS value
    FROM dated GROUP BY 1, 3
),
hc AS (
    SELECT snapshot_date, host_name, count(*) AS n FROM dated WHERE host_name <> '' GROUP BY snapshot_date, host_name
),
th AS (
    SELECT snapshot_date, 'top_hosts_by_listings' AS report, host_name AS key, CAST(n AS DOUBLE) AS value
    FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY n DESC, host_name) AS rn FROM hc)
    WHERE rn <= 10
)
SELECT * FROM nb UNION ALL SELECT * FROM rt UNION ALL SELECT * FROM nc UNION ALL SELECT * FROM pr UNION ALL SELECT * FROM th
