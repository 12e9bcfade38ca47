-- Last five hours before 12:00 UTC of hourly mentions and followers,
-- each scaled to unit length per artist, full outer joined on time.
WITH m_rows AS (
  SELECT name, time, count, followers FROM (
    SELECT name, time, count, followers,
           row_number() OVER (PARTITION BY name, time
                              ORDER BY written_at DESC, count DESC NULLS LAST,
                                       followers DESC NULLS LAST) AS rn
    FROM (SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name, time, count, followers, written_at
          FROM store_writes WHERE table_name = 'twittertrend') w) r
  WHERE rn = 1
),
f_rows AS (
  SELECT name, time, count, followers FROM (
    SELECT name, time, count, followers,
           row_number() OVER (PARTITION BY name, time
                              ORDER BY written_at DESC, count DESC NULLS LAST,
                                       followers DESC NULLS LAST) AS rn
    FROM (SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name, time, count, followers, written_at
          FROM store_writes WHERE table_name = 'spotifytrend') w) r
  WHERE rn = 1
),
ms AS (
  SELECT name, time,
         CASE WHEN v IS NULL THEN NULL WHEN norm = 0 THEN 0.0 ELSE v / norm END AS scaled
  FROM (SELECT name, time, v, sqrt(sum(v * v) OVER (PARTITION BY name)) AS norm
        FROM (SELECT name, time, CAST(count AS DOUBLE) AS v,
                     row_number() OVER (PARTITION BY name ORDER BY time DESC) AS pos
              FROM m_rows
              WHERE time >= TIMESTAMPTZ '2026-03-15 07:00:00+00' AND time < TIMESTAMPTZ '2026-03-15 12:00:00+00') a
        WHERE pos <= 5) b
),
fs AS (
  SELECT name, time,
         CASE WHEN v IS NULL THEN NULL WHEN norm = 0 THEN 0.0 ELSE v / norm END AS scaled
  FROM (SELECT name, time, v, sqrt(sum(v * v) OVER (PARTITION BY name)) AS norm
        FROM (SELECT name, time, CAST(followers AS DOUBLE) AS v,
                     row_number() OVER (PARTITION BY name ORDER BY time DESC) AS pos
              FROM f_rows
              WHERE time >= TIMESTAMPTZ '2026-03-15 07:00:00+00' AND time < TIMESTAMPTZ '2026-03-15 12:00:00+00') a
        WHERE pos <= 5) b
)
SELECT coalesce(ms.name, fs.name) AS name, timezone('UTC', coalesce(ms.time, fs.time)) AS time,
       ms.scaled AS count_scaled, fs.scaled AS followers_scaled
FROM ms FULL OUTER JOIN fs ON ms.name = fs.name AND ms.time = fs.time
