WITH cr AS (
  SELECT user_id, movie_id, rating, ts
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    AND NOT isnan(rating) AND rating >= 0.0 AND rating <= 5.0
),
one AS (SELECT user_id FROM cr GROUP BY user_id HAVING count(DISTINCT movie_id) = 1),
marked AS (SELECT cr.*, user_id IN (SELECT user_id FROM one) AS single FROM cr)
SELECT movie_id, count(*) AS count, avg(rating) AS average, count(*) FILTER (single) AS single_count,
       avg(rating) FILTER (single) AS single_average, avg(rating) FILTER (NOT single) AS other_average
FROM marked GROUP BY movie_id
