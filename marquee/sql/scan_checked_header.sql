SELECT file, 'movies' AS kind, header, coalesce(lower(header) = 'movieid,title,genres', false) AS header_ok
FROM (SELECT file, max(CASE WHEN line_no = 1 THEN line END) AS header FROM movie_files GROUP BY file)
UNION ALL
SELECT file, 'ratings' AS kind, header, coalesce(lower(header) = 'userid,movieid,rating,timestamp', false) AS header_ok
FROM (SELECT file, max(CASE WHEN line_no = 1 THEN line END) AS header FROM rating_files GROUP BY file)
