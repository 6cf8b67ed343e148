WITH
-- include: merged_snapshots snapshots
, earlier AS (
    WITH
-- include: genre_rows dim
    SELECT playlist_id, genre_category, false AS is_after FROM genre_rows
), later AS (
    WITH
-- include: genre_rows merged
    SELECT playlist_id, genre_category, true FROM genre_rows
)
SELECT playlist_id, genre_category, count(*) FILTER (NOT is_after) AS count_before,
       count(*) FILTER (is_after) AS count_after
FROM (FROM earlier UNION ALL FROM later)
GROUP BY ALL HAVING count_before <> count_after
