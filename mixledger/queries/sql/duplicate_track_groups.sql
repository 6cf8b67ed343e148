-- DuckDB lower-cases letter by letter, so the two Unicode rules that do not are applied first.
WITH lowered AS (
    SELECT *, lower(regexp_replace(
               replace(track_name, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'
           )) AS title
    FROM dim_tracks
), titled AS (
    SELECT *, trim(regexp_replace(title, '[ \t\r\n]+', ' ', 'g'), ' ') AS title_key FROM lowered
)
SELECT track_id, track_artist_id, title_key,
       first(track_id) OVER (same ORDER BY track_popularity DESC NULLS LAST, track_id)
           AS canonical_track_id,
       count(*) OVER same AS group_size
FROM titled WHERE track_artist_id IS NOT NULL AND title_key <> ''
WINDOW same AS (PARTITION BY track_artist_id, title_key)
QUALIFY group_size > 1
