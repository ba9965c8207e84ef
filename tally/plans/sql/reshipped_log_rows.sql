-- Line ids carried by two or more rows.
SELECT line_id, count(*)::BIGINT AS copies FROM access_lines GROUP BY line_id HAVING count(*) >= 2
