SELECT user_id, movie_id, rating, ts, count(*) AS copies
FROM ratings
GROUP BY user_id, movie_id, rating, ts
HAVING count(*) >= 2
