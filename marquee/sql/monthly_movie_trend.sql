WITH cr AS (
  SELECT user_id, movie_id, rating, ts
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    AND NOT isnan(rating) AND rating >= 0.0 AND rating <= 5.0
),
m AS (
  SELECT movie_id,
         CASE WHEN ts BETWEEN -62135596800 AND 253402300799
              THEN date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) END AS month,
         rating
  FROM cr
),
monthly AS (SELECT movie_id, month, count(*) AS ratings, avg(rating) AS average FROM m GROUP BY movie_id, month)
SELECT a.movie_id, CAST(a.month AS DATE) AS month, a.ratings, a.average,
       CAST(coalesce(p.ratings, 0) AS BIGINT) AS previous_ratings,
       CAST(a.ratings - coalesce(p.ratings, 0) AS BIGINT) AS change
FROM monthly a LEFT JOIN monthly p
  ON a.movie_id = p.movie_id AND a.month = CAST(p.month + INTERVAL 1 MONTH AS DATE)
