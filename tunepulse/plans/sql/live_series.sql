-- Per-second stored counts of the dictionary's fourth artist over the ten
-- minutes before 12:00 UTC.
WITH resolved AS (
  SELECT name, time, count, followers FROM (
    SELECT name, time, count, followers,
           row_number() OVER (PARTITION BY name, time
                              ORDER BY written_at DESC, count DESC NULLS LAST,
                                       followers DESC NULLS LAST) AS rn
    FROM (SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name, time, count, followers, written_at
          FROM store_writes WHERE table_name = 'live') w) r
  WHERE rn = 1
)
SELECT timezone('UTC', time) AS time, count FROM resolved
WHERE name = (SELECT lower(regexp_replace(line, '^\s+|\s+$', '', 'g')) FROM artist_lines WHERE line_no = 4)
  AND time >= TIMESTAMPTZ '2026-03-15 11:50:00+00' AND time < TIMESTAMPTZ '2026-03-15 12:00:00+00'
