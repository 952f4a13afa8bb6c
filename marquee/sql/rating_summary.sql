SELECT count(rating) AS count, avg(rating) AS mean, stddev_samp(rating) AS stddev,
       min(rating) AS min, max(rating) AS max
FROM ratings
