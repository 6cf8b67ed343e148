WITH
-- include: assembled_runs
, landed AS (
    SELECT playlist_id, ds, ts, name,
           {items: from_json(to_json(entries), '[{"added_at": "VARCHAR", "track": {
               "id": "VARCHAR", "name": "VARCHAR", "popularity": "INTEGER",
               "external_urls": {"web": "VARCHAR"},
               "album": {"id": "VARCHAR", "name": "VARCHAR",
                         "artists": [{"id": "VARCHAR", "name": "VARCHAR"}]}}}]')} AS tracks,
           from_json(to_json(artists),
               '[{"id": "VARCHAR", "name": "VARCHAR", "genres": ["VARCHAR"]}]') AS artists
    FROM assembled WHERE missing = 0
),
-- include: merged_snapshots landed
,
-- include: track_summary merged
SELECT * FROM track_summary
