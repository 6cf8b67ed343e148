WITH
-- include: genre_report dim
SELECT * EXCLUDE (total_genres_count) FROM genre_report
