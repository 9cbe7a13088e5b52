-- Current users whose id was requested for deletion, compared exactly.
SELECT user_id
FROM people
WHERE snapshot_at = (SELECT max(snapshot_at) FROM people)
  AND user_id IN (SELECT user_id FROM deletion_requests)
