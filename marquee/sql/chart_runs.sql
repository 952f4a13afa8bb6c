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
months AS (SELECT unnest(range(DATE '1996-01-01', DATE '2027-01-01', INTERVAL 1 MONTH))::DATE AS month),
sums AS (
  SELECT movie_id, greatest(ts, 0) // 86400 AS day, count(*) AS n, sum(rating) AS s
  FROM cr WHERE rating >= 3.0 AND ts < 1798761600 GROUP BY ALL
),
standing AS (
  SELECT month, movie_id, sum(n) AS count, sum(s) / sum(n) AS average
  FROM months JOIN sums ON day < (month + INTERVAL 1 MONTH)::DATE - DATE '1970-01-01'
  GROUP BY month, movie_id HAVING sum(n) >= 10
),
titles AS (SELECT movie_id, min(title) AS title FROM cm GROUP BY movie_id),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY round(average, 9) DESC, title, movie_id) AS place
  FROM standing JOIN titles USING (movie_id)
),
runs AS (
  SELECT *, datediff('month', DATE '1996-01-01', month) - row_number() OVER (PARTITION BY movie_id ORDER BY month) AS run
  FROM placed WHERE place <= 10
)
SELECT movie_id, title, min(month) AS first_month, max(month) AS last_month,
       count(*)::INT AS months, min(place)::INT AS best_rank
FROM runs GROUP BY movie_id, title, run
