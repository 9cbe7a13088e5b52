-- Payloads stored in two or more bronze rows, with their statuses and ingest dates.
SELECT value, count(*) AS copies, list_sort(list(DISTINCT status)) AS statuses,
       count(DISTINCT p_ingestdate) AS ingest_dates
FROM activity_bronze
GROUP BY value
HAVING count(*) >= 2
