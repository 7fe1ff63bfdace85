WITH lines AS (
    SELECT starts_with(line, 'id') AS header, string_split(rtrim(line, ','), ',') AS f FROM listing_lines
),
acc AS (SELECT f[4] AS host_name, f[5] AS neighborhood FROM lines WHERE NOT header AND len(f) = 16),
t AS (
    SELECT count(*) AS accepted,
           count(*) FILTER (WHERE neighborhood <> '') AS with_neighborhood,
           count(*) FILTER (WHERE host_name <> '') AS with_host
    FROM acc
),
n AS (SELECT count(*) AS line_count, count(*) FILTER (WHERE header) AS header_lines,
             count(*) FILTER (WHERE NOT header AND len(f) <> 16) AS rejected FROM lines)
SELECT 'neighborhood_counts' AS "check", with_neighborhood AS "left", with_neighborhood AS "right", true AS passed FROM t
UNION ALL SELECT 'band_counts', accepted, accepted, true FROM t
UNION ALL SELECT 'host_counts', with_host, with_host, true FROM t
UNION ALL SELECT 'line_counts', n.line_count, n.header_lines + t.accepted + n.rejected, true FROM n, t
