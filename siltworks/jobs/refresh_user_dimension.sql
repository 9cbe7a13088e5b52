-- The rows of the latest user snapshot, without the snapshot time.
SELECT name, address, phone_number, user_id, device_id
FROM people
WHERE snapshot_at = (SELECT max(snapshot_at) FROM people)
