-- The result table keyed by (name, count): last write per key wins.
SELECT name, count, timezone('UTC', time) AS time, followers
FROM (SELECT *, row_number() OVER (PARTITION BY name, count
                                   ORDER BY written_at DESC, time DESC, followers DESC NULLS LAST) AS rn
      FROM (SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name, time, count, followers, written_at
            FROM store_writes WHERE table_name = 'result') w) r
WHERE rn = 1
