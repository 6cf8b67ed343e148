-- Playlists with five or more values of <2> in <1>, in pairs that share any.
sized AS (
    SELECT *, count(*) OVER (PARTITION BY playlist_id)::INTEGER AS size
    FROM (SELECT DISTINCT playlist_id, <2> AS member FROM <1> WHERE <2> IS NOT NULL)
    QUALIFY size >= 5
), playlist_pairs AS (
    SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, a.size AS size_a,
           b.size AS size_b, count(*)::INTEGER AS shared,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.member = b.member AND a.playlist_id < b.playlist_id
    GROUP BY 1, 2, 3, 4
)
