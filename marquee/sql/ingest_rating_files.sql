WITH rating_lines AS (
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
rating_headers AS (
  SELECT file, max(CASE WHEN line_no = 1 THEN line END) AS header,
         coalesce(lower(max(CASE WHEN line_no = 1 THEN line END)) = 'userid,movieid,rating,timestamp', false) AS header_ok
  FROM rating_files GROUP BY file
)
SELECT CAST(user_id AS BIGINT) AS user_id, CAST(movie_id AS BIGINT) AS movie_id, rating, ts, file
FROM rating_rows SEMI JOIN (SELECT file FROM rating_headers WHERE header_ok) USING (file)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating) AND rating >= 0.0 AND rating <= 5.0
