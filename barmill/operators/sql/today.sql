(SELECT max(date) FROM silver_bars)
