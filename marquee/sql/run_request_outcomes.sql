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
checked AS (
SELECT request_id, errs = '' AS valid,
       CASE WHEN errs = '' THEN NULL ELSE 'Configuration errors: ' || errs END AS message
FROM (SELECT request_id, concat_ws(', ',
    CASE WHEN movies_path IS NULL OR movies_path = '' THEN 'Movies path is required' END,
    CASE WHEN ratings_path IS NULL OR ratings_path = '' THEN 'Ratings path is required' END,
    CASE WHEN min_rating IS NULL OR (NOT isnan(min_rating) AND (min_rating < 0.0 OR min_rating > 5.0))
         THEN 'minRating must be between 0.0 and 5.0' END,
    CASE WHEN min_count IS NULL OR min_count < 1 THEN 'minCount must be >= 1' END,
    CASE WHEN top_n IS NULL OR top_n < 1 THEN 'topN must be >= 1' END,
    CASE WHEN output_path IS NULL OR output_path = '' THEN 'Output path is required' END) AS errs
      FROM (SELECT DISTINCT request_id, movies_path, ratings_path, output_path, min_rating, min_count, top_n
            FROM run_requests))
),
asked AS (SELECT DISTINCT request_id, valid, message, min_rating, min_count, top_n, output_path FROM checked JOIN run_requests USING (request_id)),
reached AS (
  SELECT request_id, count(*) AS filtered_ratings FROM asked JOIN cr ON valid AND NOT isnan(min_rating) AND rating >= min_rating GROUP BY request_id
),
ranked AS (
  SELECT request_id, count(*) AS qualifying FROM (
    SELECT request_id, movie_id FROM asked JOIN cr ON valid AND NOT isnan(min_rating) AND rating >= min_rating
    GROUP BY request_id, movie_id, min_count HAVING count(*) >= min_count
  ) JOIN cm USING (movie_id) GROUP BY request_id
),
counted AS (
  SELECT *, CASE WHEN valid THEN coalesce(f, 0) END AS filtered_ratings, CASE WHEN valid THEN coalesce(q, 0) END AS qualifying,
         CASE WHEN valid THEN least(coalesce(q, 0), top_n) END AS returned
  FROM asked LEFT JOIN (SELECT request_id, filtered_ratings AS f FROM reached) USING (request_id)
  LEFT JOIN (SELECT request_id, qualifying AS q FROM ranked) USING (request_id)
)
SELECT request_id,
       valid AND (SELECT count(*) FROM cm) > 0 AND (SELECT count(*) FROM cr) > 0 AND returned > 0 AS completed,
       CASE WHEN NOT valid THEN message
            WHEN (SELECT count(*) FROM cm) = 0 THEN 'No valid movies loaded - pipeline cannot continue'
            WHEN (SELECT count(*) FROM cr) = 0 THEN 'No valid ratings loaded - pipeline cannot continue'
            WHEN filtered_ratings = 0 THEN 'No ratings >= ' || CASE WHEN isnan(min_rating) THEN 'NaN' ELSE CAST(min_rating AS VARCHAR) END || ' found - pipeline cannot continue'
            WHEN returned = 0 THEN 'No movies meet criteria (minCount >= ' || min_count || ') - try lower minCount'
            ELSE 'Pipeline completed successfully. Results written to: ' || output_path END AS message,
       filtered_ratings, qualifying, returned
FROM counted
