WITH
-- include: archived_rows
,
-- include: entries snapshots
, in_use AS (
    SELECT 'track' AS entity, item.track.id AS entity_id FROM items
    UNION SELECT 'playlist', playlist_id FROM snapshots
    UNION SELECT 'artist', artist.id FROM artist_entries
    UNION SELECT 'artist', credit.id FROM credits WHERE track_id IS NOT NULL
    UNION SELECT 'artist', track_artist_id FROM dim_track_artists
    WHERE track_id IN (SELECT item.track.id FROM items)
)
SELECT table_name, entity_id, rows_archived, in_use.entity IS NOT NULL AS restored
FROM archived_rows LEFT JOIN in_use USING (entity, entity_id)
