-- Readings that the current dimension can't repair, by the only device of the user in the snapshot before them.
WITH parsed AS (
  SELECT src.*,
         j->>'$.device_id' AS device_text,
         CASE WHEN json_type(j->'$.device_id') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
               AND regexp_matches(j->>'$.device_id', '^\s*[+-]?\d*(\.\d*)?\s*$')
               AND regexp_matches(j->>'$.device_id', '\d|\.')
              THEN TRY_CAST(coalesce(nullif(regexp_extract(trim(j->>'$.device_id'), '^([+-]?\d*)', 1), ''), '0') AS INTEGER)
         END AS device_number,
         CASE WHEN json_type(j->'$.steps') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((j->'$.steps')::VARCHAR AS INTEGER) END AS steps,
         CASE WHEN json_type(j->'$.time') = 'VARCHAR'
               AND regexp_matches(j->>'$.time', '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$')
              THEN try_strptime(regexp_replace(replace(j->>'$.time', 'T', ' '), '(\.\d{6})\d+$', '\1') || '+00',
                                ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z']) AT TIME ZONE 'UTC'
         END AS eventtime,
         j->>'$.name' AS name
  FROM (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
        FROM activity_lines) AS src
),
current_users AS (SELECT * FROM people WHERE snapshot_at = (SELECT max(snapshot_at) FROM people)),
left_over AS (
  SELECT p.* FROM parsed AS p
  WHERE p.device_number IS NULL AND NOT EXISTS (
    SELECT 1 FROM current_users AS u WHERE u.user_id = p.device_text AND TRY_CAST(u.device_id AS INTEGER) IS NOT NULL)
),
dated AS (
  SELECT *, (SELECT max(s.snapshot_at) FROM people AS s WHERE s.snapshot_at AT TIME ZONE 'UTC' <= left_over.eventtime) AS snapshot_at
  FROM left_over
),
devices AS (
  SELECT snapshot_at, user_id, CAST(min(device_id) AS INTEGER) AS device_id FROM people
  GROUP BY snapshot_at, user_id HAVING count(DISTINCT device_id) = 1
)
SELECT d.device_id, r.steps, r.eventtime, r.name, CAST(r.eventtime AS DATE) AS p_eventdate
FROM dated AS r JOIN devices AS d ON d.snapshot_at = r.snapshot_at AND d.user_id = r.device_text
