-- Parsed movie lines joined to the documents' genre rows on movie id.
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
),
parsed AS (
  SELECT src.*,
         CASE WHEN coalesce(json_type(j->'$.BackdropUrl'), 'NULL') <> 'NULL' THEN j->>'$.BackdropUrl' END AS BackdropUrl,
         CASE WHEN coalesce(json_type(j->'$.Budget'), 'NULL') <> 'NULL' THEN j->>'$.Budget' END AS Budget,
         CASE WHEN coalesce(json_type(j->'$.CreatedBy'), 'NULL') <> 'NULL' THEN j->>'$.CreatedBy' END AS CreatedBy,
         CASE WHEN json_type(j->'$.CreatedDate') = 'VARCHAR' AND regexp_matches(j->>'$.CreatedDate', '^\d{4}-\d{2}-\d{2}(T|$)')
              THEN TRY_CAST(substr(j->>'$.CreatedDate', 1, 10) AS DATE) END AS CreatedDate,
         CASE WHEN json_type(j->'$.Id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(trunc(TRY_CAST(j->>'$.Id' AS DOUBLE)) AS INTEGER)
              WHEN json_type(j->'$.Id') = 'VARCHAR'
               AND regexp_matches(j->>'$.Id', '^\s*[+-]?\d*(\.\d*)?\s*$')
               AND regexp_matches(j->>'$.Id', '\d|\.')
              THEN TRY_CAST(coalesce(nullif(regexp_extract(trim(j->>'$.Id'), '^([+-]?\d*)', 1), ''), '0') AS INTEGER)
         END AS movie_id,
         CASE WHEN coalesce(json_type(j->'$.ImdbUrl'), 'NULL') <> 'NULL' THEN j->>'$.ImdbUrl' END AS ImdbUrl,
         CASE WHEN coalesce(json_type(j->'$.OriginalLanguage'), 'NULL') <> 'NULL' THEN j->>'$.OriginalLanguage' END AS OriginalLanguage,
         CASE WHEN coalesce(json_type(j->'$.Overview'), 'NULL') <> 'NULL' THEN j->>'$.Overview' END AS Overview,
         CASE WHEN coalesce(json_type(j->'$.PosterUrl'), 'NULL') <> 'NULL' THEN j->>'$.PosterUrl' END AS PosterUrl,
         CASE WHEN coalesce(json_type(j->'$.Price'), 'NULL') <> 'NULL' THEN j->>'$.Price' END AS Price,
         CASE WHEN json_type(j->'$.ReleaseDate') = 'VARCHAR' AND regexp_matches(j->>'$.ReleaseDate', '^\d{4}-\d{2}-\d{2}(T|$)')
              THEN TRY_CAST(substr(j->>'$.ReleaseDate', 1, 10) AS DATE) END AS ReleaseDate,
         CASE WHEN coalesce(json_type(j->'$.Revenue'), 'NULL') <> 'NULL' THEN j->>'$.Revenue' END AS Revenue,
         CASE WHEN coalesce(json_type(j->'$.RunTime'), 'NULL') <> 'NULL' THEN j->>'$.RunTime' END AS RunTime,
         CASE WHEN coalesce(json_type(j->'$.Tagline'), 'NULL') <> 'NULL' THEN j->>'$.Tagline' END AS Tagline,
         CASE WHEN coalesce(json_type(j->'$.Title'), 'NULL') <> 'NULL' THEN j->>'$.Title' END AS Title,
         CASE WHEN coalesce(json_type(j->'$.TmdbUrl'), 'NULL') <> 'NULL' THEN j->>'$.TmdbUrl' END AS TmdbUrl,
         CASE WHEN coalesce(json_type(j->'$.UpdatedBy'), 'NULL') <> 'NULL' THEN j->>'$.UpdatedBy' END AS UpdatedBy,
         CASE WHEN coalesce(json_type(j->'$.UpdatedDate'), 'NULL') <> 'NULL' THEN j->>'$.UpdatedDate' END AS UpdatedDate,
         CASE WHEN coalesce(json_type(j->'$.genres'), 'NULL') <> 'NULL' THEN j->>'$.genres' END AS genres
  FROM (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
        FROM movie_lines) AS src
)
SELECT p.movie_id, g.genres_id FROM parsed AS p JOIN genres AS g ON p.movie_id = g.movie_id
