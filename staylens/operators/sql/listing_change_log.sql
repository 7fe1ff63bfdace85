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
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id, snapshot_date ORDER BY source_file DESC, line_no DESC) AS rn
    FROM dated WHERE id <> ''
),
states AS (SELECT * FROM ranked WHERE rn = 1),
dates AS (SELECT DISTINCT snapshot_date FROM listing_files),
cal AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date FROM dates),
cur AS (
    SELECT s.id AS listing_id, s.snapshot_date, s.price AS new_price
    FROM states s
),
prev AS (
    SELECT s.id AS listing_id, cal.snapshot_date, s.price AS old_price
    FROM states s JOIN cal ON cal.previous_date = s.snapshot_date
),
changes AS (
    SELECT coalesce(cur.listing_id, prev.listing_id) AS listing_id,
           coalesce(cur.snapshot_date, prev.snapshot_date) AS snapshot_date,
           CASE WHEN prev.listing_id IS NULL THEN 'added'
                WHEN cur.listing_id IS NULL THEN 'removed'
                WHEN cur.new_price IS DISTINCT FROM prev.old_price THEN 'price_changed' END AS change,
           prev.old_price, cur.new_price
    FROM cur FULL OUTER JOIN prev ON cur.listing_id = prev.listing_id AND cur.snapshot_date = prev.snapshot_date
)
SELECT listing_id, snapshot_date, change, old_price, new_price FROM changes WHERE change IS NOT NULL
