-- The names of the eight stored tables.
stored_names AS (
    SELECT unnest([
        'dim_playlists', 'dim_tracks', 'dim_track_artists', 'dim_artists', 'dim_artist_genres',
        'fact_playlist_popularity_and_size', 'fact_track_popularity', 'fact_artist_popularity'
    ]) AS name
)
