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
