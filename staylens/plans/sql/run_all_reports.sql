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
nb AS (SELECT 'avg_price_by_neighborhood' AS report, neighborhood AS key, avg(TRY_CAST(trim(price) AS DOUBLE)) AS value
       FROM acc WHERE neighborhood <> '' GROUP BY neighborhood),
rt AS (SELECT 'avg_price_by_room_type' AS report, room_type AS key,
              CAST(sum(CAST(CASE WHEN regexp_full_match(price, '[+-]?[0-9]+') THEN TRY_CAST(price AS INTEGER) END AS BIGINT)) AS DOUBLE) / count(CASE WHEN regexp_full_match(price, '[+-]?[0-9]+') THEN TRY_CAST(price AS INTEGER) END) AS value
       FROM acc WHERE room_type <> '' GROUP BY room_type),
nc AS (SELECT 'count_listings_by_neighborhood' AS report, neighborhood AS key, CAST(count(*) AS DOUBLE) AS value
       FROM acc WHERE neighborhood <> '' GROUP BY neighborhood),
pr AS (SELECT 'count_listings_by_price_range' AS report, CASE WHEN CASE WHEN regexp_full_match(price, '[+-]?[0-9]+') THEN TRY_CAST(price AS INTEGER) END <= 50 THEN '0-50' WHEN CASE WHEN regexp_full_match(price, '[+-]?[0-9]+') THEN TRY_CAST(price AS INTEGER) END <= 100 THEN '51-100' WHEN CASE WHEN regexp_full_match(price, '[+-]?[0-9]+') THEN TRY_CAST(price AS INTEGER) END <= 200 THEN '101-200' WHEN CASE WHEN regexp_full_match(price, '[+-]?[0-9]+') THEN TRY_CAST(price AS INTEGER) END > 200 THEN '200+' END AS key, CAST(count(*) AS DOUBLE) AS value
       FROM acc GROUP BY 2),
hc AS (SELECT host_name, count(*) AS n FROM acc WHERE host_name <> '' GROUP BY host_name),
th AS (SELECT 'top_hosts_by_listings' AS report, host_name AS key, CAST(n AS DOUBLE) AS value
       FROM hc ORDER BY n DESC, host_name LIMIT 10)
SELECT * FROM nb UNION ALL SELECT * FROM rt UNION ALL SELECT * FROM nc UNION ALL SELECT * FROM pr UNION ALL SELECT * FROM th
