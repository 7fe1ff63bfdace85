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
)
SELECT run_id, report_dir, key, CASE WHEN isfinite(value) THEN value END AS value FROM results
