-- Bronze rows whose status is exactly 'quarantined'.
SELECT datasource, ingesttime AT TIME ZONE 'UTC' AS ingesttime, value, status, p_ingestdate
FROM activity_bronze
WHERE status = 'quarantined'
