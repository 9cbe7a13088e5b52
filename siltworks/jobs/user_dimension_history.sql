-- Islands of consecutive snapshots for each state of a user.
WITH snapshots AS (
  SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS n
  FROM (SELECT DISTINCT snapshot_at FROM people)
),
states AS (
  SELECT DISTINCT p.user_id, p.device_id, p.name, p.address, p.phone_number, s.n
  FROM people p JOIN snapshots s USING (snapshot_at)
),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY user_id, device_id, name, address, phone_number ORDER BY n) AS run
  FROM states
),
periods AS (
  SELECT user_id, device_id, name, address, phone_number, min(n) AS first, max(n) AS last
  FROM runs GROUP BY user_id, device_id, name, address, phone_number, run
)
SELECT user_id, device_id, name, address, phone_number, a.snapshot_at AS valid_from, b.snapshot_at AS valid_to
FROM periods JOIN snapshots a ON a.n = first LEFT JOIN snapshots b ON b.n = last + 1
