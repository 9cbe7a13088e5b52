-- Distinct (movie object, genre id, genre name) rows without NULLs from the movie documents.
WITH elements AS (
  SELECT unnest(json_extract(content, '$.movie[*]')) AS m
  FROM movie_files
  WHERE contains(file_path, 'movie_') AND json_valid(content)
),
genre_rows AS (
  SELECT DISTINCT m::VARCHAR AS movie_text, CASE WHEN json_type(m->'$.Id') IN ('BIGINT', 'UBIGINT') THEN (m->'$.Id')::VARCHAR::BIGINT END AS movie_id,
         CASE WHEN json_type(g->'$.id') IN ('BIGINT', 'UBIGINT') THEN (g->'$.id')::VARCHAR::BIGINT END AS genres_id,
         CASE WHEN json_type(g->'$.name') = 'VARCHAR' THEN g->>'$.name' END AS name
  FROM (SELECT m, unnest(json_extract(m, '$.genres[*]')) AS g FROM elements
        WHERE json_type(m->'$.genres') = 'ARRAY')
),
genres AS (
  SELECT movie_id, genres_id, name FROM genre_rows
  WHERE movie_id IS NOT NULL AND genres_id IS NOT NULL AND name IS NOT NULL
)
SELECT movie_id, genres_id, name FROM genres
