-- Per movie element: its genre ids and names as two parallel arrays.
WITH elements AS (
  SELECT unnest(json_extract(content, '$.movie[*]')) AS m
  FROM movie_files
  WHERE contains(file_path, 'movie_') AND json_valid(content)
)
SELECT CASE WHEN json_type(m->'$.Id') IN ('BIGINT', 'UBIGINT') THEN (m->'$.Id')::VARCHAR::BIGINT END AS movie_id,
       CASE WHEN json_type(m->'$.genres') = 'ARRAY' THEN list_transform(json_extract(m, '$.genres[*]'), lambda g: CASE WHEN json_type(g->'$.id') IN ('BIGINT', 'UBIGINT') THEN (g->'$.id')::VARCHAR::BIGINT END) END AS genre_ids,
       CASE WHEN json_type(m->'$.genres') = 'ARRAY' THEN list_transform(json_extract(m, '$.genres[*]'), lambda g: CASE WHEN json_type(g->'$.name') = 'VARCHAR' THEN g->>'$.name' END) END AS genre_names
FROM elements
