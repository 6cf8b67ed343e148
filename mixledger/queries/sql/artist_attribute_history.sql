WITH
-- include: entries snapshots
, days AS (
    SELECT artist.id AS artist_id, ds, artist.name AS artist_name,
           coalesce([genre FOR genre IN artist.genres IF genre IS NOT NULL], []) AS genres
    FROM artist_entries WHERE artist.id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY artist.id, ds ORDER BY ts DESC, playlist_id DESC, place DESC
    ) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY ds)
            - row_number() OVER (PARTITION BY artist_id, artist_name, genres ORDER BY ds) AS island
    FROM days
)
SELECT artist_id, row_number() OVER by_start::INTEGER AS version_no, artist_name, genres,
       min(ds) AS valid_from, lead(min(ds)) OVER by_start AS valid_to, count(*) AS days_seen
FROM islands GROUP BY artist_id, artist_name, genres, island
WINDOW by_start AS (PARTITION BY artist_id ORDER BY min(ds))
