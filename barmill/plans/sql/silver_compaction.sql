SELECT *, count(*) OVER bar AS versions, min(run_date) OVER bar AS first_run
FROM silver_bars
WINDOW bar AS (PARTITION BY ticker, date)
QUALIFY run_date = max(run_date) OVER bar
