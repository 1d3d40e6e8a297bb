SELECT ticker, ma_signal, close, ma_50, ma_200 FROM ($all_kpis) WHERE date = $today
