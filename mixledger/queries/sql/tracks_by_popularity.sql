WITH
-- include: track_summary dim
SELECT *, rank() OVER (ORDER BY track_popularity DESC NULLS FIRST) AS popularity_rank
FROM track_summary
