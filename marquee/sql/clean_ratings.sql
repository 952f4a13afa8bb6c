WITH cr AS (
  SELECT user_id, movie_id, rating, ts
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    AND NOT isnan(rating) AND rating >= 0.0 AND rating <= 5.0
)
SELECT * FROM cr
