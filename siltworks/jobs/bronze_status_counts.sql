-- Bronze rows and distinct payloads per ingest date and status.
SELECT p_ingestdate, status, count(*) AS rows_total, count(DISTINCT value) AS distinct_values
FROM activity_bronze
GROUP BY p_ingestdate, status
