-- Rows read back through each registered name: all bronze rows and the current users.
SELECT 'activity_bronze' AS table_name, count(*) AS row_count FROM activity_bronze
UNION ALL
SELECT 'users', count(*) FROM people WHERE snapshot_at = (SELECT max(snapshot_at) FROM people)
