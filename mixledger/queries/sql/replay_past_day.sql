WITH
-- include: entries snapshots
, flat AS (
    SELECT artist.id AS artist_id, artist.name AS artist_name, artist.popularity AS artist_popularity,
           artist.followers.total AS artist_total_followers,
           artist.external_urls.web AS artist_external_url, ts AS last_updated_at,
           row_number() OVER (ORDER BY ds, ts, playlist_id, place) AS turn,
           ds = (SELECT min(ds) FROM (SELECT DISTINCT ds FROM snapshots ORDER BY ds DESC LIMIT 2))
               AS replayed
    FROM artist_entries WHERE artist.id IS NOT NULL
)
SELECT * EXCLUDE (turn, replayed),
       last_updated_at IS DISTINCT FROM
           first(last_updated_at) OVER (PARTITION BY artist_id ORDER BY turn DESC) AS rolled_back
FROM (SELECT * EXCLUDE (artist_genres), 0 AS turn, false AS replayed FROM dim_artists UNION ALL FROM flat)
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY replayed DESC, turn DESC) = 1
