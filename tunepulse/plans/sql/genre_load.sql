-- Distinct (genre, artist key) pairs of the genre map.
WITH members AS (
  SELECT DISTINCT genre, lower(regexp_replace(m, '^\s+|\s+$', '', 'g')) AS name
  FROM (SELECT genre, unnest(members) AS m FROM genre_lists) g
  WHERE m IS NOT NULL AND length(lower(regexp_replace(m, '^\s+|\s+$', '', 'g'))) > 0
)
SELECT genre, name FROM members
