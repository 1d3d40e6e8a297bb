WITH islands AS (
    SELECT *, max(date) OVER (PARTITION BY ticker) AS last_date,
           row_number() OVER (PARTITION BY ticker ORDER BY date)
           - row_number() OVER (PARTITION BY ticker, ma_signal ORDER BY date) AS island
    FROM ($all_kpis)
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, ma_signal, count(*) AS bars,
       (arg_max(close, date) - arg_min(close, date)) / arg_min(close, date) * 100 AS return_pct,
       max(date) = max(last_date) AS ongoing
FROM islands
GROUP BY ticker, ma_signal, island
