SELECT date, count(*) AS expected,
       count(*) FILTER (status = 'landed') AS landed,
       count(*) FILTER (status = 'late') AS late,
       count(*) FILTER (status = 'rejected') AS rejected,
       count(*) FILTER (status = 'missing') AS missing,
       landed / expected AS landed_share,
       CASE WHEN landed = 0 THEN 'lost' WHEN landed / expected < 0.8 THEN 'thin' ELSE 'full' END AS verdict
FROM ($ingest_audit)
GROUP BY date
