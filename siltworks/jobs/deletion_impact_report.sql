-- Per user on the deletion list: current device, requests, and bronze readings that are theirs.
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
        FROM activity_bronze) AS src
),
current_users AS (SELECT * FROM people WHERE snapshot_at = (SELECT max(snapshot_at) FROM people)),
listed AS (SELECT DISTINCT user_id FROM current_users WHERE user_id IN (SELECT user_id FROM deletion_requests)),
users AS (SELECT l.user_id, c.device_id FROM listed AS l LEFT JOIN current_users AS c ON l.user_id = c.user_id)
SELECT u.user_id, u.device_id,
       (SELECT count(*) FROM deletion_requests AS r WHERE r.user_id = u.user_id) AS requests,
       (SELECT count(*) FROM parsed AS p
         WHERE p.device_number = u.device_id OR p.device_text = u.user_id) AS bronze_rows
FROM users AS u
