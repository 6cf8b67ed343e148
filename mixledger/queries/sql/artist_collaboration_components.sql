WITH RECURSIVE
-- include: collaborators
, smallest (artist_id, component_id) USING KEY (artist_id) AS (
    SELECT DISTINCT track_artist_id, track_artist_id FROM dim_track_artists
    UNION ALL
    SELECT c.other_id, min(s.component_id)
    FROM smallest s
    JOIN collaborators c ON c.artist_id = s.artist_id
    JOIN recurring.smallest known ON known.artist_id = c.other_id
    WHERE s.component_id < known.component_id GROUP BY c.other_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM smallest
