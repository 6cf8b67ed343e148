WITH
-- include: assembled_runs
SELECT playlist_id, ds, coalesce(pages, 0) AS page_requests, coalesce(batches, 0) AS artist_requests,
       coalesce(len(entries), 0)::INTEGER AS item_count,
       coalesce(len(artists), 0)::INTEGER AS artist_count,
       coalesce(missing, 1) AS missing_requests, missing_requests = 0 AS landed
FROM (SELECT DISTINCT playlist_id, ds FROM api_responses) LEFT JOIN assembled USING (playlist_id, ds)
