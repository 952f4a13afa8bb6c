SELECT * FROM (
  SELECT movie_id, title, genres,
       CASE WHEN movie_id IS NULL THEN 'movieId cannot be null'
            WHEN title = '' THEN 'title cannot be empty'
            WHEN title IS NULL THEN 'title cannot be null' END AS reason
  FROM movies
) WHERE reason IS NOT NULL
