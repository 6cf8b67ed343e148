SELECT f.track_id, f.date, f.track_popularity,
       max(r.date) FILTER (r.date < f.date) AS previous_date,
       f.track_popularity::BIGINT - arg_max(r.track_popularity, r.date) FILTER (r.date < f.date)
           AS popularity_change,
       avg(r.track_popularity) FILTER (r.date > f.date - 7) AS average_7d,
       max(r.track_popularity) AS peak_to_date
FROM fact_track_popularity f
LEFT JOIN fact_track_popularity r
    ON r.track_id = f.track_id AND r.date <= f.date AND r.track_popularity IS NOT NULL
GROUP BY f.track_id, f.date, f.track_popularity
