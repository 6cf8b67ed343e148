-- The genre report over the tables whose names start with <1>.
-- include: genre_rows <1>
, totals AS (
    SELECT genre_category, count(*) AS genre_category_count,
           (sum(count(*)) OVER ())::BIGINT AS total_genres_count
    FROM genre_rows GROUP BY genre_category
), genre_report AS (
    SELECT playlist_name, genre_category, genre_category_count, total_genres_count,
-- include: share genre_category_count total_genres_count
         , list_sort(list(DISTINCT track_genre)) AS genre_category_sub_genres
    FROM genre_rows JOIN totals USING (genre_category)
    GROUP BY playlist_name, genre_category, genre_category_count, total_genres_count
)
