-- Users added, removed, changed or ambiguous between the two latest snapshots.
WITH snaps AS (SELECT DISTINCT snapshot_at FROM people ORDER BY snapshot_at DESC LIMIT 2),
bounds AS (SELECT max(snapshot_at) AS new_at,
                  CASE WHEN count(*) > 1 THEN min(snapshot_at) END AS old_at FROM snaps),
o AS (SELECT user_id, count(*) AS c, any_value(name) AS name, any_value(address) AS address,
             any_value(phone_number) AS phone_number, any_value(device_id) AS device_id
      FROM people WHERE snapshot_at = (SELECT old_at FROM bounds) GROUP BY user_id),
n AS (SELECT user_id, count(*) AS c, any_value(name) AS name, any_value(address) AS address,
             any_value(phone_number) AS phone_number, any_value(device_id) AS device_id
      FROM people WHERE snapshot_at = (SELECT new_at FROM bounds) GROUP BY user_id),
labelled AS (
  SELECT coalesce(o.user_id, n.user_id) AS user_id,
         CASE WHEN coalesce(o.c, 0) > 1 OR coalesce(n.c, 0) > 1 THEN 'ambiguous'
              WHEN o.user_id IS NULL THEN 'added'
              WHEN n.user_id IS NULL THEN 'removed'
              WHEN o.name IS DISTINCT FROM n.name OR o.address IS DISTINCT FROM n.address
                OR o.phone_number IS DISTINCT FROM n.phone_number
                OR o.device_id IS DISTINCT FROM n.device_id THEN 'changed'
         END AS change
  FROM o FULL OUTER JOIN n ON o.user_id = n.user_id)
SELECT user_id, change FROM labelled WHERE change IS NOT NULL
