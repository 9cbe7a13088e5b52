-- Per parsed movie column: all rows and the rows where it is not NULL.
WITH parsed AS (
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
SELECT 'value' AS column_name, count(*) AS rows, count(value) AS non_null FROM parsed
UNION ALL
SELECT 'BackdropUrl' AS column_name, count(*) AS rows, count(BackdropUrl) AS non_null FROM parsed
UNION ALL
SELECT 'Budget' AS column_name, count(*) AS rows, count(Budget) AS non_null FROM parsed
UNION ALL
SELECT 'CreatedBy' AS column_name, count(*) AS rows, count(CreatedBy) AS non_null FROM parsed
UNION ALL
SELECT 'CreatedDate' AS column_name, count(*) AS rows, count(CreatedDate) AS non_null FROM parsed
UNION ALL
SELECT 'movie_id' AS column_name, count(*) AS rows, count(movie_id) AS non_null FROM parsed
UNION ALL
SELECT 'ImdbUrl' AS column_name, count(*) AS rows, count(ImdbUrl) AS non_null FROM parsed
UNION ALL
SELECT 'OriginalLanguage' AS column_name, count(*) AS rows, count(OriginalLanguage) AS non_null FROM parsed
UNION ALL
SELECT 'Overview' AS column_name, count(*) AS rows, count(Overview) AS non_null FROM parsed
UNION ALL
SELECT 'PosterUrl' AS column_name, count(*) AS rows, count(PosterUrl) AS non_null FROM parsed
UNION ALL
SELECT 'Price' AS column_name, count(*) AS rows, count(Price) AS non_null FROM parsed
UNION ALL
SELECT 'ReleaseDate' AS column_name, count(*) AS rows, count(ReleaseDate) AS non_null FROM parsed
UNION ALL
SELECT 'Revenue' AS column_name, count(*) AS rows, count(Revenue) AS non_null FROM parsed
UNION ALL
SELECT 'RunTime' AS column_name, count(*) AS rows, count(RunTime) AS non_null FROM parsed
UNION ALL
SELECT 'Tagline' AS column_name, count(*) AS rows, count(Tagline) AS non_null FROM parsed
UNION ALL
SELECT 'Title' AS column_name, count(*) AS rows, count(Title) AS non_null FROM parsed
UNION ALL
SELECT 'TmdbUrl' AS column_name, count(*) AS rows, count(TmdbUrl) AS non_null FROM parsed
UNION ALL
SELECT 'UpdatedBy' AS column_name, count(*) AS rows, count(UpdatedBy) AS non_null FROM parsed
UNION ALL
SELECT 'UpdatedDate' AS column_name, count(*) AS rows, count(UpdatedDate) AS non_null FROM parsed
UNION ALL
SELECT 'genres' AS column_name, count(*) AS rows, count(genres) AS non_null FROM parsed
