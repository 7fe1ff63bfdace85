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
dates AS (SELECT DISTINCT snapshot_date FROM listing_files),
calendar AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date FROM dates),
priced AS (
    SELECT listing_id, snapshot_date, neighborhood, try_cast(price AS INTEGER) AS price
    FROM states WHERE regexp_full_match(price, '[+-]?[0-9]+') AND try_cast(price AS INTEGER) > 0
),
changes AS (
    SELECT n.neighborhood, n.snapshot_date, count(*) AS matched_listings, exp(avg(ln(n.price / o.price))) AS price_change
    FROM priced n
    JOIN calendar c ON n.snapshot_date = c.snapshot_date
    JOIN priced o ON o.listing_id = n.listing_id AND o.snapshot_date = c.previous_date
    WHERE n.neighborhood <> ''
    GROUP BY ALL
)
SELECT *, 100 * product(price_change) OVER (PARTITION BY neighborhood ORDER BY snapshot_date) AS price_index
FROM changes
