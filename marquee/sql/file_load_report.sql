WITH movie_lines AS (
  SELECT file, line_no, line FROM movie_files
  WHERE line_no > 1 AND regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
),
movie_cells AS (
  SELECT file, line_no,
         regexp_extract_all(line, '(?:"((?:[^"]|"")*)"|([^,]*))(?:,|$)', 1) AS quoted,
         regexp_extract_all(line, '(?:"((?:[^"]|"")*)"|([^,]*))(?:,|$)', 2) AS plain
  FROM movie_lines
),
movie_text AS (
  SELECT file, line_no,
         list_transform(list_zip(quoted, plain),
                        lambda p: CASE WHEN p[1] <> '' THEN replace(p[1], '""', '"')
                                       WHEN p[2] <> '' THEN p[2] END) AS c
  FROM movie_cells
),
movie_rows AS (
  SELECT file, line_no, CASE WHEN c[1] SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(c[1] AS INTEGER) END AS movie_id, c[2] AS title, c[3] AS genres
  FROM movie_text
),
rating_lines AS (
  SELECT file, line_no, line FROM rating_files
  WHERE line_no > 1 AND regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
),
rating_cells AS (
  SELECT file, line_no,
         regexp_extract_all(line, '(?:"((?:[^"]|"")*)"|([^,]*))(?:,|$)', 1) AS quoted,
         regexp_extract_all(line, '(?:"((?:[^"]|"")*)"|([^,]*))(?:,|$)', 2) AS plain
  FROM rating_lines
),
rating_text AS (
  SELECT file, line_no,
         list_transform(list_zip(quoted, plain),
                        lambda p: CASE WHEN p[1] <> '' THEN replace(p[1], '""', '"')
                                       WHEN p[2] <> '' THEN p[2] END) AS c
  FROM rating_cells
),
rating_rows AS (
  SELECT file, line_no, CASE WHEN c[1] SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(c[1] AS INTEGER) END AS user_id, CASE WHEN c[2] SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(c[2] AS INTEGER) END AS movie_id,
         TRY_CAST(c[3] AS DOUBLE) AS rating, CASE WHEN c[4] SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(c[4] AS BIGINT) END AS ts
  FROM rating_text
),
movie_headers AS (
  SELECT file, max(CASE WHEN line_no = 1 THEN line END) AS header,
         coalesce(lower(max(CASE WHEN line_no = 1 THEN line END)) = 'movieid,title,genres', false) AS header_ok
  FROM movie_files GROUP BY file
),
rating_headers AS (
  SELECT file, max(CASE WHEN line_no = 1 THEN line END) AS header,
         coalesce(lower(max(CASE WHEN line_no = 1 THEN line END)) = 'userid,movieid,rating,timestamp', false) AS header_ok
  FROM rating_files GROUP BY file
),
movie_counts AS (
  SELECT file, count(*) AS data_lines, count(*) FILTER (WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> '') AS valid FROM movie_rows GROUP BY file
),
rating_counts AS (
  SELECT file, count(*) AS data_lines, count(*) FILTER (WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating) AND rating >= 0.0 AND rating <= 5.0) AS valid FROM rating_rows GROUP BY file
)
SELECT h.file, 'movies' AS kind, h.header_ok,
       CAST(coalesce(c.data_lines, 0) AS BIGINT) AS data_lines, CAST(coalesce(c.valid, 0) AS BIGINT) AS valid,
       CAST(coalesce(c.data_lines, 0) - coalesce(c.valid, 0) AS BIGINT) AS failed
FROM movie_headers h LEFT JOIN movie_counts c USING (file)
UNION ALL
SELECT h.file, 'ratings' AS kind, h.header_ok,
       CAST(coalesce(c.data_lines, 0) AS BIGINT) AS data_lines, CAST(coalesce(c.valid, 0) AS BIGINT) AS valid,
       CAST(coalesce(c.data_lines, 0) - coalesce(c.valid, 0) AS BIGINT) AS failed
FROM rating_headers h LEFT JOIN rating_counts c USING (file)
