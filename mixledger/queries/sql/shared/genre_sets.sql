-- A group's distinct categories and genres.
list_sort(list(DISTINCT genre_category)) AS genre_categories,
list_sort(list(DISTINCT track_genre)) AS genre_category_sub_genres
