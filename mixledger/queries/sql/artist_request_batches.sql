WITH
-- include: latest_runs
,
-- include: entries latest
, numbered AS (
    SELECT playlist_id, ds, credit.id AS id,
           row_number() OVER (PARTITION BY playlist_id, ds ORDER BY min([place, subplace])) - 1 AS n
    FROM credits WHERE credit.id IS NOT NULL GROUP BY playlist_id, ds, credit.id
)
SELECT playlist_id, ds, (n // 50)::INTEGER AS batch_no, count(*)::INTEGER AS id_count,
       string_agg(id, ',' ORDER BY n) AS artist_ids
FROM numbered GROUP BY ALL
