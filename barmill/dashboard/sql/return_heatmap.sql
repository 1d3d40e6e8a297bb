SELECT date, ticker, daily_return_pct FROM ($all_kpis) WHERE date >= $today - 30
