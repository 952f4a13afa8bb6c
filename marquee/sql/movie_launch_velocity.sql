WITH cr AS (
  SELECT user_id, movie_id, rating, ts
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    AND NOT isnan(rating) AND rating >= 0.0 AND rating <= 5.0
),
f AS (SELECT movie_id, min(ts) AS first_ts FROM cr GROUP BY movie_id)
SELECT movie_id, first_ts,
       count(*) FILTER (WHERE ts < first_ts + 30 * 86400) AS launch_ratings,
       avg(rating) FILTER (WHERE ts < first_ts + 30 * 86400) AS launch_average,
       count(*) AS ratings
FROM cr JOIN f USING (movie_id)
GROUP BY movie_id, first_ts
