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
clean AS (
  SELECT CAST(movie_id AS BIGINT) AS movie_id, file, line_no, regexp_replace(title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title, list_filter(list_transform(string_split(coalesce(genres, ''), '|'), lambda g: regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda g: g <> '') AS genres
  FROM kept
),
ordered AS (
  SELECT *, lag(title) OVER w AS previous_title, lag(genres) OVER w AS previous_genres,
         lag(file) OVER w AS previous_file, lag(line_no) OVER w AS previous_line_no,
         row_number() OVER w AS n
  FROM clean WINDOW w AS (PARTITION BY movie_id ORDER BY file, line_no)
)
SELECT movie_id, file, line_no, title, genres,
       CASE WHEN n = 1 THEN 'new'
            WHEN title <> previous_title AND genres <> previous_genres THEN 'title and genres'
            WHEN title <> previous_title THEN 'title'
            WHEN genres <> previous_genres THEN 'genres'
            ELSE 'same' END AS change,
       CASE WHEN n > 1 THEN previous_file END AS previous_file,
       CASE WHEN n > 1 THEN previous_line_no END AS previous_line_no
FROM ordered
