SELECT date, ticker, high_low_range_pct FROM ($all_kpis) WHERE date >= $today - 90
