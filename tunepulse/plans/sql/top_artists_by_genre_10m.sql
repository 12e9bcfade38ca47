-- Top ten members of the 'promo' genre over the ten minutes before 12:00 UTC.
WITH resolved AS (
  SELECT name, time, count, followers FROM (
    SELECT name, time, count, followers,
           row_number() OVER (PARTITION BY name, time
                              ORDER BY written_at DESC, count DESC NULLS LAST,
                                       followers DESC NULLS LAST) AS rn
    FROM (SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name, time, count, followers, written_at
          FROM store_writes WHERE table_name = 'result') w) r
  WHERE rn = 1
),
members AS (
  SELECT DISTINCT genre, lower(regexp_replace(m, '^\s+|\s+$', '', 'g')) AS name
  FROM (SELECT genre, unnest(members) AS m FROM genre_lists) g
  WHERE m IS NOT NULL AND length(lower(regexp_replace(m, '^\s+|\s+$', '', 'g'))) > 0
),
kept AS (
  SELECT r.* FROM resolved r
  WHERE r.time >= TIMESTAMPTZ '2026-03-15 11:50:00+00' AND r.time < TIMESTAMPTZ '2026-03-15 12:00:00+00'
  AND r.name IN (SELECT name FROM members WHERE genre = 'promo')
),
totals AS (
  SELECT name, sum(count) AS count, any_value(latest) AS followers
  FROM (SELECT name, count,
               first_value(followers) OVER (PARTITION BY name ORDER BY time DESC) AS latest
        FROM kept) t
  GROUP BY name
)
SELECT CAST(rank AS INTEGER) AS rank, name, CAST(count AS BIGINT) AS count, followers
FROM (SELECT *, row_number() OVER (ORDER BY count DESC NULLS LAST, name) AS rank FROM totals) x
WHERE rank <= 10
