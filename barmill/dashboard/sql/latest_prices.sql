SELECT ticker, close AS latest_close, daily_return_pct AS day_change_pct, ma_signal
FROM ($all_kpis) WHERE date = $today
