-- Ordered pairs of different terms where the first is a substring of the second.
WITH terms AS (
  SELECT term, min(line_no) AS priority
  FROM (SELECT lower(regexp_replace(line, '^\s+|\s+$', '', 'g')) AS term, line_no FROM artist_lines WHERE line_no BETWEEN 1 AND 99) t
  WHERE length(term) > 0 GROUP BY term
)
SELECT i.term AS inner, o.term AS outer, i.priority < o.priority AS blocks
FROM terms i JOIN terms o ON i.term <> o.term AND contains(o.term, i.term)
