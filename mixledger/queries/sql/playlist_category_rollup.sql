WITH
-- include: genre_report dim
SELECT
-- include: surrogate_key playlist_name,genre_category
    AS table_id, * EXCLUDE (genre_category_pct)
FROM genre_report
