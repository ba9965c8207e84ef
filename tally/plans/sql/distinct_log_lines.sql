-- Each distinct non-empty line text (one ends_with_break CR removed) once.
SELECT DISTINCT t AS line
FROM (SELECT regexp_replace(line, '\r$', '') AS t FROM access_lines)
WHERE t <> ''
