-- Each artist's five newest points of the hourly mention series.
WITH resolved AS (
  SELECT name, time, count, followers FROM (
    SELECT name, time, count, followers,
           row_number() OVER (PARTITION BY name, time
                              ORDER BY written_at DESC, count DESC NULLS LAST,
                                       followers DESC NULLS LAST) AS rn
    FROM (SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name, time, count, followers, written_at
          FROM store_writes WHERE table_name = 'twittertrend') w) r
  WHERE rn = 1
)
SELECT name, timezone('UTC', time) AS time, CAST(position AS INTEGER) AS position, count
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY time DESC) AS position FROM resolved) x
WHERE position <= 5
