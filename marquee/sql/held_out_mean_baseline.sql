WITH cr AS (
  SELECT user_id, movie_id, rating, ts
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    AND NOT isnan(rating) AND rating >= 0.0 AND rating <= 5.0
),
t AS (SELECT *, (CAST(user_id AS HUGEINT) * 31 + movie_id) % 10 = 0 AS is_test FROM cr),
mm AS (SELECT movie_id, avg(rating) AS m FROM t WHERE NOT is_test GROUP BY movie_id),
g AS (SELECT avg(rating) AS mu FROM t WHERE NOT is_test)
SELECT count(*) AS test_rows, count(mm.m) AS covered_rows,
       sqrt(avg((coalesce(mm.m, g.mu) - t.rating) ^ 2)) AS rmse,
       avg(abs(coalesce(mm.m, g.mu) - t.rating)) AS mae
FROM t LEFT JOIN mm USING (movie_id) CROSS JOIN g
WHERE t.is_test
