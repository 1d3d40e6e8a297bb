SELECT date, ticker, close, ma_50, ma_200 FROM ($all_kpis) WHERE date >= $today - INTERVAL 12 MONTH
