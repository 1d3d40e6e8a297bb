SELECT ticker, date, count(*) AS copies, min(run_date) AS first_run, max(run_date) AS last_run,
       arg_min(close, run_date) AS first_close, arg_max(close, run_date) AS last_close,
       count(DISTINCT (open, high, low, close, volume)) > 1 AS conflicting
FROM silver_bars
GROUP BY ticker, date
HAVING count(*) > 1
