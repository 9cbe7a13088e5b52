-- Lines, non-NULL values and blank lines of each raw feed.
SELECT 'activity_lines' AS table_name, count(*) AS line_count, count(value) AS non_null_values,
       count(*) FILTER (WHERE regexp_matches(value, '^\s*$')) AS blank_lines
FROM activity_lines
UNION ALL
SELECT 'movie_lines', count(*), count(value),
       count(*) FILTER (WHERE regexp_matches(value, '^\s*$'))
FROM movie_lines
