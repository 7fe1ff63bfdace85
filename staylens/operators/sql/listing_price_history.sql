WITH split AS (
    SELECT source_file, line_no, string_split(rtrim(line, ','), ',') AS f
    FROM listing_lines
    WHERE NOT starts_with(line, 'id')
),
file_dates AS (
    SELECT source_file, arg_min(snapshot_date, struct_pack(l := landed_at, s := snapshot_date)) AS snapshot_date
    FROM listing_files GROUP BY source_file
),
ranked AS (
    SELECT f[1] AS listing_id, snapshot_date, f[5] AS neighborhood, f[10] AS price,
           row_number() OVER (PARTITION BY f[1], snapshot_date ORDER BY source_file DESC, line_no DESC) AS rn
    FROM split JOIN file_dates USING (source_file)
    WHERE len(f) = 16 AND f[1] <> ''
),
states AS (SELECT * FROM ranked WHERE rn = 1),
marked AS (
    SELECT *, lag(price) OVER w AS before, row_number() OVER w = 1 OR lag(price) OVER w IS DISTINCT FROM price AS starts
    FROM states WINDOW w AS (PARTITION BY listing_id ORDER BY snapshot_date)
),
periods AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY listing_id ORDER BY snapshot_date) AS period FROM marked
),
grouped AS (
    SELECT listing_id, period, min(snapshot_date) AS valid_from, min(price) AS price,
           arg_min(coalesce(before, chr(0)), snapshot_date) AS previous, count(*) AS snapshot_count
    FROM periods GROUP BY listing_id, period
)
SELECT listing_id, valid_from, lead(valid_from) OVER (PARTITION BY listing_id ORDER BY period) AS valid_to,
       price, nullif(previous, chr(0)) AS previous_price, snapshot_count
FROM grouped
