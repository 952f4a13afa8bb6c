SELECT 'movies' AS source, 'movie_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE movie_id IS NULL) AS nulls FROM movies
UNION ALL
SELECT 'movies' AS source, 'title' AS column_name, count(*) AS rows, count(*) FILTER (WHERE title IS NULL) AS nulls FROM movies
UNION ALL
SELECT 'movies' AS source, 'genres' AS column_name, count(*) AS rows, count(*) FILTER (WHERE genres IS NULL) AS nulls FROM movies
UNION ALL
SELECT 'ratings' AS source, 'user_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS nulls FROM ratings
UNION ALL
SELECT 'ratings' AS source, 'movie_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE movie_id IS NULL) AS nulls FROM ratings
UNION ALL
SELECT 'ratings' AS source, 'rating' AS column_name, count(*) AS rows, count(*) FILTER (WHERE rating IS NULL) AS nulls FROM ratings
UNION ALL
SELECT 'ratings' AS source, 'ts' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ts IS NULL) AS nulls FROM ratings
