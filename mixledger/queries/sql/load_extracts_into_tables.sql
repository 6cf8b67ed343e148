WITH
-- include: accepted %
,
-- include: staged_keys
, stored AS (SELECT name, key_1, key_2, last_updated_at FROM natural_keys
), batch AS (
    SELECT table_name, cells[1], CASE
               WHEN starts_with(table_name, 'fact_') THEN cells[2]
               WHEN table_name IN ('dim_track_artists', 'dim_artist_genres') THEN cells[3] END,
           stamp, turn
    FROM accepted
),
-- include: upserted stored name,key_1,key_2
SELECT name AS table_name,
       (SELECT count(*) FROM records r WHERE r.table_name = name) AS records_read,
       (SELECT count(reason) FROM records r WHERE r.table_name = name) AS records_rejected,
       count(*) FILTER (action = 'inserted') AS keys_inserted,
       count(*) FILTER (action = 'updated') AS keys_updated,
       count(action) AS rows_after, max(last_updated_at) AS latest_update
FROM stored_names LEFT JOIN upserted USING (name) GROUP BY name
