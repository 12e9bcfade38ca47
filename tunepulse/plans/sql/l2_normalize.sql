-- Each artist's hourly follower series divided by its Euclidean norm.
WITH resolved AS (
  SELECT name, time, count, followers FROM (
    SELECT name, time, count, followers,
           row_number() OVER (PARTITION BY name, time
                              ORDER BY written_at DESC, count DESC NULLS LAST,
                                       followers DESC NULLS LAST) AS rn
    FROM (SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name, time, count, followers, written_at
          FROM store_writes WHERE table_name = 'spotifytrend') w) r
  WHERE rn = 1
)
SELECT name, timezone('UTC', time) AS time,
       CASE WHEN followers IS NULL THEN NULL
            WHEN norm = 0 THEN 0.0
            ELSE followers / norm END AS followers_scaled
FROM (SELECT *, sqrt(sum(CAST(followers AS DOUBLE) * followers) OVER (PARTITION BY name)) AS norm
      FROM resolved) x
