WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
              - row_number() OVER (PARTITION BY ticker, status IN ('missing', 'rejected') ORDER BY date) AS island
    FROM ($ingest_audit)
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS open_days,
       count(*) FILTER (status = 'rejected') AS rejected_days
FROM islands
WHERE status IN ('missing', 'rejected')
GROUP BY ticker, island
