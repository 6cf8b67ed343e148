-- Each playlist's last snapshot that has an item list.
current_runs AS (
    SELECT * FROM snapshots WHERE tracks.items IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY ds DESC, ts DESC) = 1
)
