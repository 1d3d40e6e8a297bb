SELECT date_trunc('hour', fetch_time) AS window_start, count(*) AS rows_in, count(reason) AS rejected,
       count(*) FILTER (reason IS NULL AND date < run_date) AS late_bars,
       count(DISTINCT ticker) FILTER (reason IS NULL) AS tickers
FROM ($typed_bronze)
WHERE fetch_time IS NOT NULL
GROUP BY ALL
