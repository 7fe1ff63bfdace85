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
avail AS (SELECT report_dir, run_id FROM availability WHERE available),
run_pairs AS (
    SELECT * FROM (
        SELECT report_dir, run_id, lag(run_id) OVER (PARTITION BY report_dir ORDER BY run_id) AS previous_run_id
        FROM avail
    ) WHERE previous_run_id IS NOT NULL
),
vals AS (
    SELECT report_dir, run_id, key, value FROM (
        SELECT *, row_number() OVER (PARTITION BY report_dir, run_id, key ORDER BY file_name DESC, line_no DESC) AS rn
        FROM results
    ) WHERE rn = 1
),
cur AS (
    SELECT p.report_dir, p.run_id, p.previous_run_id, v.key, v.value AS current_value
    FROM run_pairs p JOIN vals v ON v.report_dir = p.report_dir AND v.run_id = p.run_id
),
old AS (
    SELECT p.report_dir, p.run_id, p.previous_run_id, v.key, v.value AS previous_value
    FROM run_pairs p JOIN vals v ON v.report_dir = p.report_dir AND v.run_id = p.previous_run_id
)
SELECT coalesce(cur.report_dir, old.report_dir) AS report_dir,
       coalesce(cur.run_id, old.run_id) AS run_id,
       coalesce(cur.key, old.key) AS key,
       coalesce(cur.previous_run_id, old.previous_run_id) AS previous_run_id,
       old.previous_value, cur.current_value,
       cur.current_value - old.previous_value AS change
FROM cur FULL OUTER JOIN old
  ON cur.report_dir = old.report_dir AND cur.run_id = old.run_id AND cur.key = old.key
