-- Ten most mentioned artists of every hour of the hourly mention series.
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
SELECT timezone('UTC', time) AS time, CAST(rank AS INTEGER) AS rank, name, count
FROM (SELECT *, row_number() OVER (PARTITION BY time ORDER BY count DESC, name) AS rank
      FROM resolved WHERE count IS NOT NULL) x
WHERE rank <= 10
