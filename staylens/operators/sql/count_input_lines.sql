SELECT count(*) AS line_count FROM listing_lines
