-- Quarantined bronze rows per ingest date: repairable now, or no key, unknown user, user without device.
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
                                ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z'])
         END AS eventtime,
         j->>'$.name' AS name
  FROM (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
        FROM (SELECT * FROM activity_bronze WHERE status = 'quarantined')) AS src
),
current_users AS (SELECT * FROM people WHERE snapshot_at = (SELECT max(snapshot_at) FROM people)),
users AS (SELECT user_id, bool_or(TRY_CAST(device_id AS INTEGER) IS NOT NULL) AS has_device FROM current_users GROUP BY user_id)
SELECT p.p_ingestdate, count(*) AS quarantined_rows,
       count(*) FILTER (WHERE u.has_device) AS repairable,
       count(*) FILTER (WHERE p.device_text IS NULL) AS no_key,
       count(*) FILTER (WHERE p.device_text IS NOT NULL AND u.user_id IS NULL) AS unknown_user,
       count(*) FILTER (WHERE NOT u.has_device) AS no_device
FROM parsed AS p LEFT JOIN users AS u ON p.device_text = u.user_id
GROUP BY p.p_ingestdate
