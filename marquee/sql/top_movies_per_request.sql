WITH cm AS (
  SELECT movie_id,
         regexp_replace(title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title,
         list_filter(list_transform(string_split(coalesce(genres, ''), '|'),
                                    lambda g: regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                     lambda g: g <> '') AS genres
  FROM movies
  WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> ''
),
cr AS (
  SELECT user_id, movie_id, rating, ts
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    AND NOT isnan(rating) AND rating >= 0.0 AND rating <= 5.0
),
req AS (SELECT DISTINCT request_id, movies_path, ratings_path, output_path, min_rating, min_count, top_n
              FROM run_requests),
valid AS (SELECT * FROM req WHERE concat_ws(', ',
    CASE WHEN movies_path IS NULL OR movies_path = '' THEN 'Movies path is required' END,
    CASE WHEN ratings_path IS NULL OR ratings_path = '' THEN 'Ratings path is required' END,
    CASE WHEN min_rating IS NULL OR (NOT isnan(min_rating) AND (min_rating < 0.0 OR min_rating > 5.0))
         THEN 'minRating must be between 0.0 and 5.0' END,
    CASE WHEN min_count IS NULL OR min_count < 1 THEN 'minCount must be >= 1' END,
    CASE WHEN top_n IS NULL OR top_n < 1 THEN 'topN must be >= 1' END,
    CASE WHEN output_path IS NULL OR output_path = '' THEN 'Output path is required' END) = '' AND NOT isnan(min_rating)),
s AS (SELECT v.request_id, v.min_count, v.top_n, cr.movie_id, count(*) AS count, avg(cr.rating) AS average
        FROM valid v JOIN cr ON cr.rating >= v.min_rating
        GROUP BY v.request_id, v.min_count, v.top_n, cr.movie_id)
SELECT request_id, rank, title, count, average FROM (
  SELECT request_id, top_n, title, count, average,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY average DESC, title, movie_id) AS INTEGER) AS rank
  FROM s JOIN cm USING (movie_id) WHERE count >= min_count
) WHERE rank <= top_n
