WITH cr AS (
  SELECT user_id, movie_id, rating, ts
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    AND NOT isnan(rating) AND rating >= 0.0 AND rating <= 5.0
),
active AS (
  SELECT DISTINCT user_id,
         date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS month
  FROM cr WHERE ts BETWEEN -62135596800 AND 253402300799
),
cohorts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id),
j AS (
  SELECT c.cohort,
         (year(a.month) - year(c.cohort)) * 12 + (month(a.month) - month(c.cohort)) AS k
  FROM active a JOIN cohorts c USING (user_id)
)
SELECT CAST(cohort AS DATE) AS cohort,
       count(*) FILTER (WHERE k = 0) AS users,
       count(*) FILTER (WHERE k = 1) AS month_1,
       count(*) FILTER (WHERE k = 3) AS month_3,
       count(*) FILTER (WHERE k = 6) AS month_6,
       count(*) FILTER (WHERE k = 12) AS month_12
FROM j GROUP BY cohort
