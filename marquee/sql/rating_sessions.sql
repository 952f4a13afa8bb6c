WITH cr AS (
  SELECT user_id, movie_id, rating, ts
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    AND NOT isnan(rating) AND rating >= 0.0 AND rating <= 5.0
),
marked AS (
  SELECT *, coalesce(CAST(ts AS HUGEINT) - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800, true) AS starts FROM cr
),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS ratings, count(DISTINCT movie_id) AS movies, avg(rating) AS average
FROM numbered GROUP BY user_id, session
