WITH cr AS (
  SELECT user_id, movie_id, rating, ts
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    AND NOT isnan(rating) AND rating >= 0.0 AND rating <= 5.0
),
d AS (SELECT movie_id, CAST(floor(ts / 86400) AS BIGINT) AS day, count(*) AS n, sum(rating) AS s FROM cr GROUP BY 1, 2)
SELECT a.movie_id, a.day, CAST(sum(b.n) AS BIGINT) AS count_30d, sum(b.s) / sum(b.n) AS average_30d
FROM d a JOIN d b ON a.movie_id = b.movie_id AND b.day BETWEEN a.day - 29 AND a.day
GROUP BY a.movie_id, a.day
