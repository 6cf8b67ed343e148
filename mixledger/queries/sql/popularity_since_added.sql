WITH readings AS (
    SELECT track_id, date, track_popularity AS reading,
           max(date) OVER track AS latest_date,
           arg_max(track_popularity, date) OVER track AS latest_popularity
    FROM fact_track_popularity WHERE track_popularity IS NOT NULL
    WINDOW track AS (PARTITION BY track_id)
)
SELECT track_id, playlist_id, make_timestamp(epoch_us(track_added_to_playlist_at))::DATE AS added_date,
       date AS entry_date, reading AS entry_popularity, latest_date, latest_popularity,
       latest_popularity::BIGINT - reading AS popularity_change
FROM dim_tracks JOIN readings USING (track_id) WHERE abs(date - added_date) <= 7
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY abs(date - added_date), date) = 1
