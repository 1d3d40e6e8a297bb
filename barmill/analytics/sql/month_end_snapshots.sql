-- Each month end's known rows form a history of their own, under a ticker prefixed with that date.
WITH history AS (
    SELECT * REPLACE (month_end::VARCHAR || ticker AS ticker)
    FROM silver_bars
    JOIN (SELECT DISTINCT last_day(date) AS month_end FROM silver_bars) ON greatest(date, run_date) <= month_end
)
SELECT known.ticker[:10]::DATE AS month_end, known.ticker[11:] AS ticker, date, close,
       monthly_return_pct, ma_50, ma_200, ma_signal
FROM ($history_kpis) AS known
QUALIFY date = max(date) OVER (PARTITION BY known.ticker) AND last_day(date) = month_end
