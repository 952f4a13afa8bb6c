SELECT source, reason, count(*) AS rows FROM (
  SELECT 'movies' AS source, CASE WHEN movie_id IS NULL THEN 'movieId cannot be null'
            WHEN title = '' THEN 'title cannot be empty'
            WHEN title IS NULL THEN 'title cannot be null' END AS reason FROM movies
  UNION ALL
  SELECT 'ratings' AS source, CASE WHEN user_id IS NULL THEN 'userId cannot be null'
            WHEN movie_id IS NULL THEN 'movieId cannot be null'
            WHEN rating IS NULL THEN 'rating cannot be null'
            WHEN isnan(rating) OR rating < 0.0 OR rating > 5.0
              THEN 'rating must be between 0.0 and 5.0, got: '
                   || CASE WHEN isnan(rating) THEN 'NaN' ELSE CAST(rating AS VARCHAR) END
            WHEN ts IS NULL THEN 'timestamp cannot be null' END AS reason FROM ratings
) WHERE reason IS NOT NULL
GROUP BY source, reason
