-- The last snapshot of each playlist and day.
latest AS (
    SELECT * FROM snapshots
    QUALIFY row_number() OVER (PARTITION BY playlist_id, ds ORDER BY ts DESC) = 1
)
