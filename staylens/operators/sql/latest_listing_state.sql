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
spans AS (
    SELECT id, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot
    FROM states GROUP BY id
)
SELECT s.id AS listing_id, spans.first_snapshot, spans.last_snapshot,
       s.name, s.host_id, s.host_name, s.neighborhood, s.sub_neighborhood, s.room_type, s.price
FROM states s JOIN spans ON s.id = spans.id AND s.snapshot_date = spans.last_snapshot
