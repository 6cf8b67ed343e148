SELECT ds, kind,
       CASE status WHEN 200 THEN 'success' WHEN 429 THEN 'rate_limited' ELSE 'warning' END AS outcome,
       count(*) AS responses, count(DISTINCT playlist_id) AS playlists,
       max(retry_after) FILTER (status = 429) AS max_retry_after
FROM (SELECT DISTINCT * FROM api_responses) GROUP BY ALL
