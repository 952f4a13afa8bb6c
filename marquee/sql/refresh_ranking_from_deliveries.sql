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
movie_headers AS (
  SELECT file, max(CASE WHEN line_no = 1 THEN line END) AS header,
         coalesce(lower(max(CASE WHEN line_no = 1 THEN line END)) = 'movieid,title,genres', false) AS header_ok
  FROM movie_files GROUP BY file
),
kept AS (
  SELECT * FROM movie_rows SEMI JOIN (SELECT file FROM movie_headers WHERE header_ok) USING (file)
  WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> ''
),
last AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY file DESC, line_no DESC) AS rn FROM kept
),
catalogue AS (
SELECT CAST(movie_id AS BIGINT) AS movie_id, regexp_replace(title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title, list_filter(list_transform(string_split(coalesce(genres, ''), '|'), lambda g: regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda g: g <> '') AS genres, file, line_no
FROM last WHERE rn = 1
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
rating_headers AS (
  SELECT file, max(CASE WHEN line_no = 1 THEN line END) AS header,
         coalesce(lower(max(CASE WHEN line_no = 1 THEN line END)) = 'userid,movieid,rating,timestamp', false) AS header_ok
  FROM rating_files GROUP BY file
),
clean AS (
SELECT CAST(user_id AS BIGINT) AS user_id, CAST(movie_id AS BIGINT) AS movie_id, rating, ts, file
FROM rating_rows SEMI JOIN (SELECT file FROM rating_headers WHERE header_ok) USING (file)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating) AND rating >= 0.0 AND rating <= 5.0
),
scored AS (
  SELECT movie_id, count(*) AS count, avg(rating) AS average,
         count(*) FILTER (file < (SELECT max(file) FROM clean)) AS earlier,
         avg(rating) FILTER (file < (SELECT max(file) FROM clean)) AS earlier_average
  FROM clean WHERE rating >= 3.0 GROUP BY movie_id
),
placed AS (
  SELECT movie_id, row_number() OVER (ORDER BY average DESC, title, movie_id) AS rank
  FROM scored JOIN catalogue USING (movie_id) WHERE count >= 10
),
placed_before AS (
  SELECT movie_id, row_number() OVER (ORDER BY earlier_average DESC, title, movie_id) AS previous_rank
  FROM scored JOIN catalogue USING (movie_id) WHERE earlier >= 10
)
SELECT CAST(rank AS INTEGER) AS rank, previous_rank, movie_id, title, count, average
FROM placed JOIN scored USING (movie_id) JOIN catalogue USING (movie_id) LEFT JOIN placed_before USING (movie_id)
WHERE rank <= 10
