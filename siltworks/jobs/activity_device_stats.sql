-- Per device, statistics of the steps of its silver rows after a full run.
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
)
SELECT device_id, count(*) AS readings, count(steps) AS step_readings, avg(steps) AS mean_steps,
       stddev_samp(steps) AS stddev_steps, max(steps) AS max_steps
FROM silver GROUP BY device_id
