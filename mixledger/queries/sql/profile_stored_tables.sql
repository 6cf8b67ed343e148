-- include: column_profile dim_playlists
UNION ALL
-- include: column_profile dim_tracks
UNION ALL
-- include: column_profile dim_track_artists
UNION ALL
-- include: column_profile dim_artists
UNION ALL
-- include: column_profile dim_artist_genres
UNION ALL
-- include: column_profile fact_playlist_popularity_and_size
UNION ALL
-- include: column_profile fact_track_popularity
UNION ALL
-- include: column_profile fact_artist_popularity
