WITH cm AS (
  SELECT movie_id,
         regexp_replace(title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title,
         list_filter(list_transform(string_split(coalesce(genres, ''), '|'),
                                    lambda g: regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                     lambda g: g <> '') AS genres
  FROM movies
  WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> ''
),
gs AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM cm)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies
FROM gs a JOIN gs b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
