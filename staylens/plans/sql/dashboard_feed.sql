WITH decodable AS (
    SELECT run_id, report_dir, file_name, line_no,
           string_split(regexp_replace(line, '[()]', '', 'g'), ',') AS pieces
    FROM report_lines
    WHERE starts_with(file_name, 'part-')
      AND NOT regexp_full_match(line, '[\t\n\x{000B}\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*')
      AND contains(line, ',')
),
results AS (
    SELECT run_id, report_dir, file_name, line_no,
           regexp_replace(pieces[1], '^[\t\n\x{000B}\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{000B}\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS key,
           TRY_CAST(nullif(regexp_extract(coalesce(pieces[2], ''),
               '^[\t\n\x{000B}\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([+-]?(?:Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))', 1), '') AS DOUBLE) AS value
    FROM decodable
),
runs AS (SELECT DISTINCT run_id FROM report_lines),
pairs AS (SELECT run_id, report_dir FROM runs, (SELECT report_dir FROM report_catalog)),
availability AS (
    SELECT p.run_id, p.report_dir, count(r.run_id) AS group_count, count(r.run_id) > 0 AS available
    FROM pairs p LEFT JOIN results r ON r.run_id = p.run_id AND r.report_dir = p.report_dir
    GROUP BY p.run_id, p.report_dir
),
latest AS (SELECT report_dir, max(run_id) AS run_id FROM availability WHERE available GROUP BY report_dir)
SELECT c.position, r.report_dir, c.title, c.unit_label, r.run_id, r.key, r.value
FROM results r JOIN latest USING (report_dir, run_id) JOIN report_catalog c USING (report_dir)
