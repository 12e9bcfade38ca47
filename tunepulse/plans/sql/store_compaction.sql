-- Current contents of every stored table: last write per (table, name, time).
SELECT table_name, name, timezone('UTC', time) AS time, count, followers, timezone('UTC', written_at) AS written_at
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, name, time
                                   ORDER BY written_at DESC, count DESC NULLS LAST, followers DESC NULLS LAST) AS rn
      FROM (SELECT table_name, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name, time, count, followers, written_at FROM store_writes) w) r
WHERE rn = 1
