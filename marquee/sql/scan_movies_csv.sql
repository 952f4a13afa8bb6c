WITH lines AS (
  SELECT file, line_no, line FROM movie_files
  WHERE line_no > 1 AND regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
),
cells AS (
  SELECT regexp_extract_all(line, '(?:"((?:[^"]|"")*)"|([^,]*))(?:,|$)', 1) AS quoted,
         regexp_extract_all(line, '(?:"((?:[^"]|"")*)"|([^,]*))(?:,|$)', 2) AS plain
  FROM lines
),
text AS (
  SELECT list_transform(list_zip(quoted, plain),
                        lambda p: CASE WHEN p[1] <> '' THEN replace(p[1], '""', '"')
                                       WHEN p[2] <> '' THEN p[2] END) AS c
  FROM cells
)
SELECT CASE WHEN c[1] SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(c[1] AS INTEGER) END AS movie_id,
       c[2] AS title,
       c[3] AS genres
FROM text
