WITH
-- include: answers
, listed AS (
    SELECT playlist_id, ds, seq, count(*) OVER (PARTITION BY playlist_id, ds) AS requests,
           unnest(entries) AS artist, generate_subscripts(entries, 1) AS place
    FROM answers WHERE kind = 'artists'
)
SELECT playlist_id, ds,
       row_number() OVER (PARTITION BY playlist_id, ds ORDER BY seq, place)::INTEGER AS artist_position,
       seq, artist ->> '$.id' AS artist_id, artist ->> '$.name' AS artist_name,
       (artist ->> '$.popularity')::INTEGER AS artist_popularity,
       (artist ->> '$.followers.total')::INTEGER AS artist_total_followers,
       requests::INTEGER AS total_number_of_requests
FROM listed
