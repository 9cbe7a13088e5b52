-- Silver rows appended from the new bronze rows whose integer device key is present.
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
        FROM (SELECT * FROM activity_bronze WHERE status = 'new')) AS src
)
SELECT device_number AS device_id, steps, eventtime, name,
       CAST(eventtime AS DATE) AS p_eventdate
FROM parsed WHERE device_number IS NOT NULL
