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
)
SELECT CAST(movie_id AS BIGINT) AS movie_id, regexp_replace(title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title, list_filter(list_transform(string_split(coalesce(genres, ''), '|'), lambda g: regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda g: g <> '') AS genres
FROM movie_rows WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> ''
