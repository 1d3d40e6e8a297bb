WITH islands AS (
    SELECT *, max(date) OVER (PARTITION BY ticker) AS last_date,
           row_number() OVER (PARTITION BY ticker ORDER BY date)
           - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS island
    FROM ($current_bars)
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, close, count(*) AS bars,
       count(*) FILTER (volume > 0) AS traded_bars, max(date) = max(last_date) AS ongoing
FROM islands
GROUP BY ticker, close, island
HAVING count(*) >= 5
