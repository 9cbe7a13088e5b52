-- Top-level JSON fields of both feeds by value type.
WITH objects AS (
  SELECT 'activity' AS feed, value FROM activity_lines UNION ALL SELECT 'movie', value FROM movie_lines
),
fields AS (
  SELECT feed, unnest(json_keys(value)) AS field, value
  FROM objects WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
typed AS (
  SELECT feed, field, json_type(value->('$."' || field || '"')) AS kind FROM fields
)
SELECT feed, field,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                 WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS lines,
       CASE feed WHEN 'activity' THEN field IN ('time', 'name', 'device_id', 'steps', 'day', 'month', 'hour')
                 ELSE field IN ('BackdropUrl', 'Budget', 'CreatedBy', 'CreatedDate', 'Id', 'ImdbUrl', 'OriginalLanguage',
                                'Overview', 'PosterUrl', 'Price', 'ReleaseDate', 'Revenue', 'RunTime', 'Tagline', 'Title',
                                'TmdbUrl', 'UpdatedBy', 'UpdatedDate', 'genres') END AS declared
FROM typed GROUP BY ALL
