WITH history AS (SELECT * FROM ($bronze_to_silver) WHERE date <= run_date)
SELECT ticker, date, close AS latest_close, volume, daily_return_pct AS day_change_pct
FROM ($history_kpis)
QUALIFY date = max(date) OVER (PARTITION BY ticker)
