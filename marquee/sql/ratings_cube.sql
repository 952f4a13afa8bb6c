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
years AS (
  SELECT movie_id, min(CAST(nullif(regexp_extract(title, '\(([0-9]{4})\)$', 1), '') AS INTEGER)) AS release_year FROM cm GROUP BY movie_id
),
labels AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM cm),
facts AS (
  SELECT user_id, movie_id, rating, release_year,
         CASE WHEN ts BETWEEN -62135596800 AND 253402300799 THEN CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) END AS rated_year
  FROM cr JOIN years USING (movie_id)
)
SELECT true AS by_genre, grouping(release_year) = 0 AS by_release_year, grouping(rated_year) = 0 AS by_rated_year,
       genre, release_year, rated_year, count(*) AS ratings, count(DISTINCT user_id) AS users, avg(rating) AS average
FROM facts LEFT JOIN labels USING (movie_id)
GROUP BY GROUPING SETS ((genre, release_year, rated_year), (genre, release_year), (genre, rated_year), (genre))
UNION ALL
SELECT false, grouping(release_year) = 0, grouping(rated_year) = 0,
       NULL, release_year, rated_year, count(*), count(DISTINCT user_id), avg(rating)
FROM facts
GROUP BY GROUPING SETS ((release_year, rated_year), (release_year), (rated_year), ())
HAVING count(*) > 0
