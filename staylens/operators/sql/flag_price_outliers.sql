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
priced AS (SELECT source_file, line_no, neighborhood, CASE WHEN regexp_full_match(price, '[+-]?[0-9]+') THEN TRY_CAST(price AS INTEGER) END AS price FROM acc WHERE neighborhood <> ''),
med AS (SELECT neighborhood, quantile_cont(price, 0.5) AS median_price FROM priced GROUP BY neighborhood),
mad AS (
    SELECT neighborhood, quantile_cont(abs(price - median_price), 0.5) AS mad
    FROM priced JOIN med USING (neighborhood) GROUP BY neighborhood
)
SELECT source_file, line_no, neighborhood, price, median_price, mad
FROM priced JOIN med USING (neighborhood) JOIN mad USING (neighborhood)
WHERE (mad = 0 AND price <> median_price) OR (mad > 0 AND abs(price - median_price) > 5 * mad)
