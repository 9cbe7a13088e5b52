-- Steps per device, current user and day: each reading once, broken ones from their neighbours.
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
silver AS (
  SELECT coalesce(p.device_number, TRY_CAST(u.device_id AS INTEGER)) AS device_id, p.steps, p.eventtime, p.name,
         CAST(p.eventtime AS DATE) AS p_eventdate,
         p.device_number IS NULL AS repaired
  FROM parsed AS p
  LEFT JOIN current_users AS u
    ON p.device_number IS NULL AND p.device_text = u.user_id AND TRY_CAST(u.device_id AS INTEGER) IS NOT NULL
  WHERE p.device_number IS NOT NULL OR u.user_id IS NOT NULL
),
valid AS (SELECT device_id, eventtime, max(steps) AS steps FROM silver
          WHERE steps >= 0 AND eventtime IS NOT NULL GROUP BY device_id, eventtime),
near AS (
  SELECT b.device_id, b.eventtime,
         (SELECT v.steps FROM valid AS v WHERE v.device_id = b.device_id AND v.eventtime < b.eventtime
          ORDER BY v.eventtime DESC LIMIT 1) AS prev_steps,
         (SELECT v.steps FROM valid AS v WHERE v.device_id = b.device_id AND v.eventtime > b.eventtime
          ORDER BY v.eventtime ASC LIMIT 1) AS next_steps
  FROM silver AS b WHERE b.steps = -1 AND b.eventtime IS NOT NULL
),
mended AS (
  SELECT DISTINCT device_id, eventtime,
         CASE WHEN prev_steps IS NOT NULL AND next_steps IS NOT NULL
              THEN CAST(floor((prev_steps + next_steps) / 2) AS INTEGER)
              ELSE coalesce(prev_steps, next_steps) END AS repaired_steps
  FROM near
),
readings AS (SELECT DISTINCT device_id, steps, eventtime, name, p_eventdate FROM silver WHERE eventtime IS NOT NULL),
daily AS (
  SELECT device_id, p_eventdate, count(*) AS readings,
         CAST(sum(CASE WHEN steps = -1 THEN repaired_steps WHEN steps >= 0 THEN steps END) AS BIGINT) AS total_steps
  FROM readings LEFT JOIN mended USING (device_id, eventtime)
  GROUP BY device_id, p_eventdate
),
owners AS (SELECT DISTINCT user_id, device_id FROM current_users)
SELECT device_id, user_id, p_eventdate, readings, total_steps
FROM daily LEFT JOIN owners USING (device_id)
