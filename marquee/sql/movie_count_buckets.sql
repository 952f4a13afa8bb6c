WITH cr AS (
  SELECT user_id, movie_id, rating, ts
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    AND NOT isnan(rating) AND rating >= 0.0 AND rating <= 5.0
),
s AS (SELECT movie_id, count(*) AS count, avg(rating) AS average FROM cr GROUP BY movie_id)
SELECT CAST(length(bin(count)) - 1 AS INTEGER) AS bucket, count(*) AS movies,
       CAST(sum(count) AS BIGINT) AS ratings, min(count) AS min_count, max(count) AS max_count
FROM s GROUP BY 1
