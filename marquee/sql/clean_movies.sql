WITH cm AS (
  SELECT movie_id,
         regexp_replace(title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title,
         list_filter(list_transform(string_split(coalesce(genres, ''), '|'),
                                    lambda g: regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                     lambda g: g <> '') AS genres
  FROM movies
  WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> ''
)
SELECT movie_id, title, genres FROM cm
