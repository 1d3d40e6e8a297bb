SELECT date, ticker, sector, fund_name, close, volume, daily_return_pct FROM ($all_kpis) JOIN funds USING (ticker)
