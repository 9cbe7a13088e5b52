-- Current users repeated in the dimension or with a row lacking a device.
SELECT user_id, count(*) AS rows_total,
       count(*) FILTER (WHERE device_id IS NULL) AS null_device_rows,
       count(DISTINCT device_id) AS distinct_devices
FROM people
WHERE snapshot_at = (SELECT max(snapshot_at) FROM people)
GROUP BY user_id
HAVING count(*) > 1 OR count(*) FILTER (WHERE device_id IS NULL) > 0
