-- Each track with its genre sets, over the tables whose names start with <1>.
-- include: genre_rows <1>
, track_sets AS (
    SELECT track_id,
-- include: genre_sets
    FROM genre_rows GROUP BY track_id
), track_summary AS (
    SELECT track_id, playlist_id, playlist_name, track_name, track_artist_name, track_album_name,
           genre_categories, genre_category_sub_genres, track_popularity
    FROM <1>_tracks JOIN track_sets USING (track_id)
)
