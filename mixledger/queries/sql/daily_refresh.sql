WITH
-- include: merged_snapshots snapshots
,
-- include: genre_report merged
SELECT * EXCLUDE (total_genres_count) FROM genre_report
