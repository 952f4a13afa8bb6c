WITH cm AS (
  SELECT movie_id,
         regexp_replace(title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title,
         list_filter(list_transform(string_split(coalesce(genres, ''), '|'),
                                    lambda g: regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                     lambda g: g <> '') AS genres
  FROM movies
  WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> ''
),
cr AS (
  SELECT user_id, movie_id, rating, ts
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    AND NOT isnan(rating) AND rating >= 0.0 AND rating <= 5.0
),
gs AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM cm),
pm AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM cr GROUP BY movie_id)
SELECT genre, count(*) AS movies, CAST(coalesce(sum(n), 0) AS BIGINT) AS ratings, sum(s) / sum(n) AS average
FROM gs LEFT JOIN pm USING (movie_id)
GROUP BY genre
