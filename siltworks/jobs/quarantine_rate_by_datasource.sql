-- Share of settled (loaded or quarantined) bronze rows that are quarantined, per feed label.
SELECT datasource,
       count(*) AS rows_total,
       count(*) FILTER (WHERE status = 'quarantined') AS quarantined,
       count(*) FILTER (WHERE status = 'loaded') AS loaded,
       CASE WHEN count(*) FILTER (WHERE status IN ('quarantined', 'loaded')) > 0
            THEN (count(*) FILTER (WHERE status = 'quarantined'))::DOUBLE
                 / count(*) FILTER (WHERE status IN ('quarantined', 'loaded'))
       END AS quarantine_share
FROM activity_bronze
GROUP BY datasource
