WITH RECURSIVE cm AS (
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
titled AS (SELECT DISTINCT movie_id, title FROM cm WHERE title <> ''),
linked AS (SELECT DISTINCT a.movie_id AS a, b.movie_id AS b FROM titled a JOIN titled b USING (title)),
reached AS (
  SELECT DISTINCT movie_id AS a, movie_id AS b FROM cm
  UNION
  SELECT reached.a, linked.b FROM reached JOIN linked ON reached.b = linked.a
),
films AS (SELECT a AS movie_id, min(b) AS film_id FROM reached GROUP BY a),
titles AS (SELECT film_id, coalesce(min(title) FILTER (title <> ''), '') AS title FROM films JOIN cm USING (movie_id) GROUP BY film_id),
rated AS (SELECT film_id, count(*) AS count, avg(rating) AS average FROM films JOIN cr USING (movie_id) GROUP BY film_id)
SELECT film_id, count(*) AS movie_ids, any_value(title) AS title, coalesce(any_value(count), 0) AS count, any_value(average) AS average
FROM films JOIN titles USING (film_id) LEFT JOIN rated USING (film_id) GROUP BY film_id
