WITH history AS (SELECT * FROM silver_bars)
SELECT *,
       lag(date) OVER by_date AS previous_date,
       lag(close) OVER by_date AS previous_close,
       (close - previous_close) / previous_close AS bar_return
FROM ($latest_versions)
WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
