-- Distinct terms of dictionary lines 1 to 99, trimmed and lower-cased, with
-- the smallest line number as priority.
SELECT term, min(line_no) AS priority
FROM (SELECT lower(regexp_replace(line, '^\s+|\s+$', '', 'g')) AS term, line_no FROM artist_lines WHERE line_no BETWEEN 1 AND 99) t
WHERE length(term) > 0
GROUP BY term
